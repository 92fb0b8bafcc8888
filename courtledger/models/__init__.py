"""Rating, forecasting and clustering models fitted on season data."""
