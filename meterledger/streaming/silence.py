"""Detect meters that stay silent for longer than they can buffer their readings.

The table has one row per meter for its latest contact, in state ``heard``, or ``silent`` once that
contact is over a week old. When a silent meter reports again, the silence is kept as ``ended``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.functions import hours
from meterledger.limits import MAX_LATENESS_HOURS
from meterledger.operators import extent
from meterledger.sources.table import Change, Snapshot, Table
from meterledger.sources.usage_log import UsageLog
from meterledger.streaming.runner import Batch, StreamReport, drain

_LATEST_CONTACT_STATES = ("heard", "silent")
_SILENCE_STATES = ("silent", "ended")


def contact_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores each meter's latest contact and past silences."""
    return Table(spark, path, schemas.METER_CONTACT, "state", sort_by=("meter_id",))


def read_silences(contacts: Table) -> DataFrame:
    """Read all silences longer than a week. Ongoing silences have a null ``next_heard_hour``."""
    return contacts.snapshot().read(_SILENCE_STATES).drop("state")


def stream_contacts(log: UsageLog, contacts: Table, checkpoint: str) -> StreamReport:
    """Update the contact table with the rows ingested since the last checkpoint, then stop.

    Any row counts as a contact, billable or not. Late files in partitions older than a meter's
    latest contact have no effect, so recorded silences are never revised.
    """

    def process_batch(batch: Batch) -> None:
        def build_change(snapshot: Snapshot) -> Change:
            updated_df = _update_contacts(
                snapshot.read(_LATEST_CONTACT_STATES), batch.rows
            )
            return Change(updated_df, replaces=_LATEST_CONTACT_STATES)

        batch.write_once(contacts, build_change)

    return drain(
        log,
        checkpoint,
        lambda df: df.select("meter_id", "ingestion_hour"),
        process_batch,
    )


def _update_contacts(latest_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each meter's latest contact after this batch, plus the silences the batch ends."""
    last_heard = F.col("last_heard_hour")
    next_heard = F.col("next_heard_hour")
    # A late or empty batch must not move the current hour backwards.
    stored_hour = latest_df.agg(
        F.max(hours.hour_number(last_heard) + F.col("silent_hours"))
    ).scalar()
    current_hour = F.greatest(extent.last_hour(batch_df), stored_hour)
    next_contact = F.lead(last_heard).over(
        Window.partitionBy("meter_id").orderBy(last_heard)
    )
    gap_hours = F.coalesce(
        hours.hour_number(next_heard), current_hour
    ) - hours.hour_number(last_heard)
    exceeds_limit = F.col("silent_hours") > MAX_LATENESS_HOURS
    state = (
        F.when(next_heard.isNotNull(), "ended")
        .when(exceeds_limit, "silent")
        .otherwise("heard")
    )
    return (
        _contacts_since(latest_df, batch_df)
        .withColumn("next_heard_hour", next_contact)
        .withColumn("silent_hours", gap_hours)
        .filter(exceeds_limit | next_heard.isNull())
        .withColumn("state", state)
    )


def _contacts_since(latest_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each meter's latest stored contact hour and any later contact hours in the batch."""
    contact_hour = F.col("last_heard_hour")
    known_hour = F.col("known")
    contacts_df = batch_df.select(
        "meter_id", F.col("ingestion_hour").alias("last_heard_hour")
    ).dropna()
    return (
        contacts_df.unionByName(
            latest_df.withColumn("known", contact_hour), allowMissingColumns=True
        )
        .groupBy("meter_id", contact_hour)
        .agg(F.max(hours.hour_number(known_hour)).alias("known"))
        .withColumn("known", F.max(known_hour).over(Window.partitionBy("meter_id")))
        .filter(known_hour.isNull() | (hours.hour_number(contact_hour) >= known_hour))
        .drop("known")
    )
