"""Models trained on historical flights: risk scoring, forecasting, regression and peer group clustering."""
