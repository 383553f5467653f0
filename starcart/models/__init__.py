"""Statistical models fitted on the star schema: forecasting, prediction and clustering."""

from datetime import date

# Default train/test split date. Predictive models train on data known before this date and score
# later data, so that predictions can be compared with actual outcomes.
CUTOFF = date(2023, 9, 1)
