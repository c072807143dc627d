"""Resolve the health facility that each clinic database belongs to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collate, rtrim

from carefold.operators.rows import first_per_key


def _collated_equals(left_column: str, right_column: str) -> Column:
    left, right = (
        collate(rtrim(column), "UNICODE_CI_AI")
        for column in (left_column, right_column)
    )
    # An equality predicate would become a join key, and collated keys rule out a hash join.
    return left.between(right, right)


def default_locations(site_db: DataFrame, site_metadata: DataFrame) -> DataFrame:
    """Return the location matching each listed database's ``default_location`` setting.

    The setting is entered manually, so matching ignores case, accents and trailing spaces. Ties
    are broken by lowest ID. A database with no match is omitted and is not considered a site.
    """
    locations = site_metadata.filter(
        "kind = 'location' AND uuid IS NOT NULL"
    ).withColumnsRenamed({"entry_id": "location_id", "uuid": "location_uuid"})
    matches = locations.join(site_db, "source_db").filter(
        _collated_equals("name", "default_location")
    )
    return first_per_key(
        matches,
        ["source_db"],
        "location_id",
        ["location_id", "location_uuid", "name", "description"],
    )
