"""Trip duration prediction from distance, zones and pickup time."""

import math
from datetime import date

from pyspark.sql import DataFrame

from curbline.functions import clock
from curbline.functions.sql import all_of, column_map
from curbline.models.additive import Formula, fit_models
from curbline.schemas import PICKUP

# The log scale makes traffic effects multiplicative and limits the influence of very long trips.
DURATION_FORMULA = Formula(
    target="ln(trip_dur_second)",
    trend="ln(trip_distance)",
    factors=(
        "pu_hour + if(pu_day IN ('Sat', 'Sun'), 24, 0)",
        "pulocationid",
        "dolocationid",
    ),
    default=math.log(600),
)


def predict_trip_duration(
    clean: DataFrame, split_date: date = date(2020, 11, 1)
) -> DataFrame:
    """Predict ``expected_seconds`` for the trips picked up on or after ``split_date``.

    The model is trained on earlier trips not flagged as doubtful. Predictions are clamped between
    one second and one day. Requires the pickup timestamp, ``trip_dur_second`` and ``doubtful``.
    """
    before_split = f"{PICKUP} < TIMESTAMP_NTZ '{split_date.isoformat()}'"
    training = clean.filter(all_of(before_split, "doubtful = 0"))
    (model,) = fit_models(training, [DURATION_FORMULA])
    seconds = f"greatest(1, least(exp(log_seconds), {clock.DAY_SECONDS}))"
    return (
        model.predict(clean.filter(f"NOT {before_split}"), "log_seconds")
        .withColumns(column_map(expected_seconds=seconds))
        .drop("log_seconds")
    )
