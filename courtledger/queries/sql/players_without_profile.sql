SELECT player_id FROM box_scores WHERE player_id IS NOT NULL
EXCEPT
SELECT player_id FROM profile_feed
