"""Hold out the last week of history for model evaluation."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

DAYS_PER_WEEK = 7


def get_holdout_cutoff(history: DataFrame) -> Column:
    """Return the last training date as a literal column, or null if the history is empty."""
    max_date = history.select(F.max("report_date")).first()[0]
    return lit(max_date and max_date - datetime.timedelta(days=DAYS_PER_WEEK)).cast(
        "date"
    )
