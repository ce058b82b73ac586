"""Incremental maintenance of the staging, fact and dimension tables.

Each function takes the stored table and the newly arrived rows and
returns the table's next state.  The three admission rules differ and are
kept distinct:

* staging admits batch rows whose event time is strictly past the greatest
  stored event time (late, replayed and equal-time rows are lost);
* the fact and the application dimension admit staging rows from strictly
  newer loads;
* the customer dimension re-ranks all staged history and admits winners
  loaded at or after the newest stored load.

An empty target (NULL mark) admits every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.incremental import admit_after, high_water_mark, keyed_upsert
from quoteflow.plans import models
from quoteflow.schema import DIM_APPLICATIONS_COLUMNS, FACT_QUOTE_COLUMNS

EPOCH_FLOOR = "1900-01-01 00:00:00"


def newer_events(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """Typed rows strictly past the stored event-time mark."""
    return admit_after(typed, "event_timestamp", high_water_mark(stored, "event_timestamp"))


def stg_loans_delta(stored: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Batch rows admitted to staging: cleaned, and strictly past the stored event-time mark."""
    return newer_events(stored, models.stg_loans(raw_batch))


def stg_loans_incremental(stored: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Next staging state: stored rows of other quotes plus the admitted batch rows."""
    delta = stg_loans_delta(stored, raw_batch)
    return keyed_upsert(stored, delta, ["quote_ref"])


def newer_loads(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Staging rows of loads strictly newer than the newest stored one."""
    return admit_after(staging, "load_timestamp", high_water_mark(stored, "load_timestamp"))


def fact_quote_incremental(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Next fact state: staging rows of strictly newer loads replace stored rows by quote_ref."""
    delta = newer_loads(stored, staging).select(*FACT_QUOTE_COLUMNS)
    return keyed_upsert(stored, delta, ["quote_ref"])


def dim_applications_incremental(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Next application state: newer application rows replace stored rows by quote_ref.

    A stored row whose quote has since lost its application is kept.
    """
    delta = newer_loads(stored, staging.where(F.col("application_ref").isNotNull()))
    return keyed_upsert(stored, delta.select(*DIM_APPLICATIONS_COLUMNS), ["quote_ref"])


def dim_customer_incremental(stored: DataFrame, staging: DataFrame) -> DataFrame:
    """Next customer state: re-rank all staging, upsert winners loaded at or after the stored mark."""
    mark = F.coalesce(high_water_mark(stored, "load_timestamp"),
                      F.lit(EPOCH_FLOOR).cast("timestamp_ntz"))
    winners = admit_after(models.dim_customer(staging), "load_timestamp", mark, inclusive=True)
    return keyed_upsert(stored, winners, ["customer_ref"])
