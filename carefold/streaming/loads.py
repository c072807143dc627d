"""Streaming loads that append incoming rows exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, min_by, struct, to_date, when

from carefold.keys import ENCOUNTER_KEY
from carefold.operators.rows import drop_soft_deleted, union_by_name
from carefold.operators.skew import fully_salted_join
from carefold.plans.facts import PICKUP, as_extract, dated_encounters, fact_observations
from carefold.runtime.folders import Folder
from carefold.runtime.scratch import staged, staging
from carefold.sinks.audit import split_rejects
from carefold.sinks.schemas import REJECTS
from carefold.sinks.tables import Journal
from carefold.sources.landed import Sources
from carefold.sources.schemas import SOURCE_TABLES, Schema
from carefold.streaming.changelog import ChangeLog
from carefold.streaming.runner import StreamJob, batch_time

PICKUPS = Schema.of(
    source_db="string",
    obs_id="bigint",
    pickup_date="date",
    next_scheduled="date",
    uuid="string",
    patient_uuid="string",
    location_uuid="string",
)
_ENCOUNTERS = Schema.of(
    encounter_id="bigint", source_db="string", patient_id="bigint", day="date"
)
_OBSERVATIONS = Schema.of(
    encounter_id="bigint",
    source_db="string",
    obs_id="bigint",
    uuid="string",
    next_scheduled="date",
)


def load_pickups(
    encounters: DataFrame, observations: DataFrame, src: Sources, home: Folder
) -> StreamJob:
    """Build a job that appends each pickup once both its encounter and observation have arrived, in either order.

    Spark's state store is not used. Pharmacy encounters at the home location are stored in one table,
    and unmatched observations are buffered in another only until their encounter arrives.
    """
    pickups = Journal(home / PICKUP.table, PICKUPS)
    rejects = Journal(home / "rejects", REJECTS)
    encounter_log = ChangeLog(
        home / "encounters", _ENCOUNTERS, ENCOUNTER_KEY, is_serial=True
    )

    def filter_unmatched(obs_df: DataFrame, batch: int) -> DataFrame:
        return obs_df.join(
            encounter_log.before(batch + 1, obs_df), ENCOUNTER_KEY, "anti"
        )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        pending_obs = ChangeLog(
            home / "waiting",
            _OBSERVATIONS,
            ENCOUNTER_KEY,
            partial(filter_unmatched, batch=batch),
            is_serial=True,
        )
        with staging(batch_df.sparkSession) as stage:
            batch_df = stage(batch_df)
            new_encounters = batch_df.filter("day IS NOT NULL").select(
                _ENCOUNTERS.names
            )
            new_obs = batch_df.filter("day IS NULL").select(_OBSERVATIONS.names)
            candidate_obs = union_by_name(
                [new_obs, pending_obs.before(batch, new_encounters).drop("batch")]
            )
            candidate_encounters = union_by_name(
                [new_encounters, encounter_log.before(batch, new_obs).drop("batch")]
            )
            joined = stage(
                fully_salted_join(
                    candidate_obs, candidate_encounters, ENCOUNTER_KEY, "obs_id", "left"
                )
            )
            extracted = stage(as_extract(src, joined.filter("day IS NOT NULL"), PICKUP))
            valid, rejected = split_rejects(
                extracted, PICKUP.table, batch_time(home, batch)
            )
            rejects.append(str(batch), rejected)
            pickups.append(str(batch), valid)
            encounter_log.append(batch, new_encounters)
            pending_obs.append(batch, joined.filter("day IS NULL"))

    pharmacy_encounters = dated_encounters(src.at_home(encounters), PICKUP).withColumn(
        "day", to_date("encounter_datetime")
    )
    appointments = fact_observations(observations, PICKUP).filter(
        "encounter_id IS NOT NULL"
    )
    combined_stream = union_by_name(
        [
            pharmacy_encounters.select(_ENCOUNTERS.names),
            appointments.select(_OBSERVATIONS.names),
        ]
    )
    return StreamJob(home, combined_stream, process_batch, pickups.read)


def load_distinct_observations(observations: DataFrame, home: Folder) -> StreamJob:
    """Build a job that deduplicates non-voided observations by UUID, keeping all those with a null UUID.

    Spark's state store is not used. Each batch is deduplicated to the earliest-entered row per UUID,
    then anti-joined against the UUIDs already in the table.
    """
    schema = SOURCE_TABLES["obs"]
    table = ChangeLog(home / "observations", schema, ["uuid"])

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        entry_order = struct("date_created", "source_db", "obs_id")
        grouped = batch_df.groupBy("uuid", when(isnull("uuid"), entry_order))
        with staged(
            grouped.agg(
                min_by(struct(*schema.names), entry_order).alias("first")
            ).select("first.*")
        ) as deduplicated:
            with_uuid = deduplicated.filter("uuid IS NOT NULL")
            new_obs = with_uuid.join(
                table.before(batch, with_uuid).select("uuid"), "uuid", "anti"
            )
            table.append(
                batch, new_obs.unionByName(deduplicated.filter("uuid IS NULL"))
            )

    return StreamJob(home, drop_soft_deleted(observations), process_batch, table.read)
