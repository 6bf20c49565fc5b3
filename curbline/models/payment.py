"""Card or cash imputation for trips without a payment code."""

from datetime import date

from pyspark.sql import DataFrame

from curbline.functions import clock
from curbline.functions.sql import column_map, case_when
from curbline.models.additive import Formula, fit_models
from curbline.operators.decoding import add_label
from curbline.schemas import CHARGE_COLUMNS

_CHARGES = " + ".join(f"abs(coalesce({name}, 0))" for name in CHARGE_COLUMNS)

# The meter only records card tips. A null tip may still be included in the total.
_TIP_EVIDENCE = case_when(
    [
        ("tip_amount <> 0", "'tipped'"),
        ("tip_amount = 0", "'not tipped'"),
        (f"abs(total_amount) > {_CHARGES} + 0.005", "'total exceeds charges'"),
    ],
    "'none'",
)
_FARE_BAND = "floor(2 * log2(1 + abs(fare_amount)))"

CARD_PAYMENT_FORMULA = Formula(
    target="double(paid_by_card)",
    factors=(_TIP_EVIDENCE, f"{_TIP_EVIDENCE}, {_FARE_BAND}"),
    default=0.5,
)


def impute_payment_type(
    raw: DataFrame, payment_codes: DataFrame, split_date: date = date(2020, 11, 1)
) -> DataFrame:
    """Predict ``p_card`` for trips without a payment code and for a labelled holdout set.

    The model is trained on card and cash trips with ``file_month`` before ``split_date``. Later ones
    form the holdout set, with the true label in ``paid_by_card``, which is null for uncoded trips.
    """
    label = "CASE payment WHEN 'Credit card' THEN true WHEN 'Cash' THEN false END"
    trips = add_label(raw, payment_codes, "payment").withColumns(
        column_map(paid_by_card=label)
    )
    before_split = f"file_month < {clock.date_literal(split_date)}"
    (model,) = fit_models(trips.filter(before_split), [CARD_PAYMENT_FORMULA])
    to_score = trips.filter(
        f"payment_type IS NULL OR (paid_by_card IS NOT NULL AND NOT {before_split})"
    )
    return model.predict(to_score, "p_card").withColumns(
        column_map(p_card="greatest(0, least(p_card, 1))")
    )
