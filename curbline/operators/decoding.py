"""Lookup joins that map codes and zone IDs to labels."""

from pyspark.sql import DataFrame

from curbline.distributed.lookups import broadcast_if_small
from curbline.sources.codes import CODE_COLUMNS, CodeLists


def add_label(
    trips: DataFrame, codes: DataFrame, label: str, how: str = "left"
) -> DataFrame:
    """Add a label from a lookup table. An inner join drops trips with null or unmatched codes."""
    join_key = CODE_COLUMNS[label]
    return trips.join(
        broadcast_if_small(codes.selectExpr(f"id AS {join_key}", label)), join_key, how
    )


def add_labels(trips: DataFrame, codes: CodeLists, how: str = "left") -> DataFrame:
    """Add ``vendor``, ``payment`` and ``trip``, keeping the codes."""
    trips = add_label(trips, codes.vendor, "vendor", how)
    trips = add_label(trips, codes.payment, "payment", how)
    return add_label(trips, codes.trip, "trip", how)


def decode_vendor(trips: DataFrame, vendor_codes: DataFrame) -> DataFrame:
    """Replace ``vendorid`` with ``vendor``, dropping trips with unmatched codes."""
    return add_label(trips, vendor_codes, "vendor", "inner").drop("vendorid")


def decode_payment(trips: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Replace ``payment_type`` with ``payment``, dropping trips with unmatched codes."""
    return add_label(trips, payment_codes, "payment", "inner").drop("payment_type")


def decode_trip_type(trips: DataFrame, trip_codes: DataFrame) -> DataFrame:
    """Replace ``trip_type`` with ``trip``, dropping trips with unmatched codes."""
    return add_label(trips, trip_codes, "trip", "inner").drop("trip_type")


def add_zone_names(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Add ``pu_borough``, ``pu_zone``, ``do_borough`` and ``do_zone``, null for unknown zones."""
    for prefix in ("pu", "do"):
        zone_names = zone_lookup.selectExpr(
            f"locationid AS {prefix}locationid",
            f"borough AS {prefix}_borough",
            f"zone_name AS {prefix}_zone",
        )
        trips = trips.join(
            broadcast_if_small(zone_names), f"{prefix}locationid", "left"
        )
    return trips


def decode_zones_and_rates(
    trips: DataFrame, zone_lookup: DataFrame, rate_codes: DataFrame
) -> DataFrame:
    """Add pickup and dropoff zone names, boroughs and the ``rate`` label, keeping all trips."""
    return add_label(add_zone_names(trips, zone_lookup), rate_codes, "rate")
