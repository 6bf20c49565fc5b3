"""Code lookups: small ``(id, label)`` tables whose label column is named after the lookup."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The trip column used as the join key for each lookup table.
CODE_COLUMNS = {
    "vendor": "vendorid",
    "rate": "ratecodeid",
    "payment": "payment_type",
    "trip": "trip_type",
}

# Labels from the public trip record data dictionary, for feeds without their own lookup tables.
STANDARD_LABELS = {
    "vendor": {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc"},
    "rate": {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
    },
    "payment": {
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
    "trip": {1: "Street-hail", 2: "Dispatch"},
}


def code_table(spark: SparkSession, name: str) -> DataFrame:
    """Build a standard lookup table, using Arrow so the optimizer has size statistics."""
    labels = STANDARD_LABELS[name]
    return spark.createDataFrame(
        pa.table({"id": list(labels), name: list(labels.values())})
    )


@dataclass(frozen=True)
class CodeLists:
    """The lookup tables that a clean trip's vendor, payment and trip codes must match."""

    vendor: DataFrame
    payment: DataFrame
    trip: DataFrame

    @classmethod
    def standard(cls, spark: SparkSession) -> "CodeLists":
        """Build the lookup tables from the public data dictionary."""
        return cls(*(code_table(spark, name) for name in ("vendor", "payment", "trip")))
