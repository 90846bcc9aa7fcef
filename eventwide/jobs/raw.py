"""Jobs of the raw layer: build each event's wide table and merge later deliveries into it.

Each run writes into a new table store below the session's shared folder and returns the
table it wrote, read back by name with its columns in table order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.jobs.inputs import Inputs
from eventwide.operators.joins import anti_join_new_events as anti_join_op
from eventwide.operators.joins import identity_of_log, match_on_columns as match_op, with_identity
from eventwide.operators.flatten import exclude_events
from eventwide.plans.fanout import stage_by_event
from eventwide.plans.raw import build_raw_table, load_raw_incremental, raw_rows
from eventwide.plans.tables import TableStore
from eventwide.session import shared_dir
from eventwide.spec import IDENTITY


def build_raw_event(spark: SparkSession, data_dir: str, event_name: str) -> DataFrame:
    """Build one event's raw table from the log and return its rows."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    cols = inp.columns(event_name)
    names = raw_rows(inp.log, event_name, inp.spec, cols).columns
    store = TableStore.fresh(spark, "raw")
    table = build_raw_table(store, inp.log, event_name, inp.spec, cols)
    return store.read(table, names)


def load_raw_event(
    spark: SparkSession, data_dir: str, event_name: str, null_safe: bool = False, runs: int = 1, **options
) -> DataFrame:
    """Build one event's raw table from the log, then merge the later delivery ``runs`` times.

    ``options`` go to ``load_raw_incremental``.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    cols = inp.columns(event_name)
    names = raw_rows(inp.log, event_name, inp.spec, cols).columns
    store = TableStore.fresh(spark, "raw")
    table = build_raw_table(store, inp.log, event_name, inp.spec, cols)
    for _ in range(runs):
        load_raw_incremental(store, table, inp.batch, event_name, inp.spec, cols, null_safe, **options)
    return store.read(table, names)


def build_raw_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of purchase events."""
    return build_raw_event(spark, data_dir, "purchase")


def build_raw_ad_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of ad_show events; both SDK spellings stay separate columns."""
    return build_raw_event(spark, data_dir, "ad_show")


def build_raw_ad_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of ad_click events."""
    return build_raw_event(spark, data_dir, "ad_click")


def build_raw_level_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of level_up events; the later catalog line decides the level slot."""
    return build_raw_event(spark, data_dir, "level_up")


def build_raw_sign_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of sign_up events; the pinned and catalogued group_id become two columns."""
    return build_raw_event(spark, data_dir, "sign_up")


def build_raw_screen_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of screen_view events, the largest and most skewed event type."""
    return build_raw_event(spark, data_dir, "screen_view")


def build_raw_session_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of session_start events: only the pinned parameters."""
    return build_raw_event(spark, data_dir, "session_start")


def build_raw_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table of user_engagement events."""
    return build_raw_event(spark, data_dir, "user_engagement")


def load_raw_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of the later delivery into the purchase table (NULL equals nothing)."""
    return load_raw_event(spark, data_dir, "purchase")


def load_raw_purchase_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge into the purchase table, with NULL identity values equal."""
    return load_raw_event(spark, data_dir, "purchase", null_safe=True)


def load_raw_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NULL-safe purchase load run twice with the same delivery; the rerun adds nothing."""
    return load_raw_event(spark, data_dir, "purchase", null_safe=True, runs=2, delivery_id="event_batch")


def load_raw_pruned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge into the purchase table that reads only the stored dates of the delivery.

    An event counts as stored only if it is stored under the same date.
    """
    return load_raw_event(spark, data_dir, "purchase", same_date_identity=True)


def load_raw_screen_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of the later delivery into the screen_view table."""
    return load_raw_event(spark, data_dir, "screen_view")


def load_raw_ad_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of the later delivery into the ad_show table."""
    return load_raw_event(spark, data_dir, "ad_show")


def load_raw_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default load for every catalogued, non-excluded event: rows before, inserted, after.

    The log and the delivery are each read once and staged by event; events then build and
    load their tables concurrently, each reading only its own staged rows.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "raw-all")
    events = [e for e in inp.catalogued_events if e not in inp.spec.excluded_events]
    log = stage_by_event(store, exclude_events(inp.log, inp.spec.excluded_events), events, "staged_log")
    batch = stage_by_event(store, exclude_events(inp.batch, inp.spec.excluded_events), events, "staged_batch")

    def run(event: str) -> tuple[str, int, int, int]:
        cols = inp.columns(event)
        table = build_raw_table(store, log, event, inp.spec, cols)
        result = load_raw_incremental(store, table, batch, event, inp.spec, cols, count=True)
        return event, result.rows_before, result.rows_inserted, result.rows_after

    with ThreadPoolExecutor(max_workers=4) as pool:
        out = list(pool.map(run, events))
    return spark.createDataFrame(
        out, "event_name string, rows_before bigint, rows_inserted bigint, rows_after bigint"
    )


def anti_join_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the later delivery whose event identity the log does not hold."""
    inp = Inputs(spark, data_dir)
    fresh = anti_join_op(with_identity(inp.batch), identity_of_log(inp.log), IDENTITY)
    return fresh.select(*inp.batch.columns)


def match_on_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the later delivery that repeat an event the log already holds."""
    inp = Inputs(spark, data_dir)
    repeated = match_op(with_identity(inp.batch), identity_of_log(inp.log), IDENTITY)
    return repeated.select(*inp.batch.columns)


_EVERY_MATCH = [(comp, word) for comp in ("=", "<>", "<", "<=", ">", ">=") for word in ("and", "or")]


def _count_matches(inp: Inputs, columns: list[str], by: list[str]) -> DataFrame:
    """Delivered rows that the log matches on ``columns``, and the others, for every comparator and group of ``by``."""
    shared_dir(inp.spark)
    # Only the compared columns matter, so repeats are counted and compared once. The log is read anew for
    # each comparison: few of its events repeat, and a copy of them takes more room than their columns in the log.
    batch = with_identity(inp.batch).groupBy(*columns).agg(F.count("*").alias("rows")).checkpoint(eager=True)
    log = identity_of_log(inp.log).select(*columns)
    groups = "".join(f"{c} {batch.schema[c].dataType.simpleString()}, " for c in by)

    def counts(df: DataFrame) -> dict[tuple, int]:
        return {tuple(r)[:-1]: r["rows"] for r in df.groupBy(*by).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).collect()}

    total = counts(batch)

    def run(case: tuple[str, str]) -> list[tuple]:
        found = counts(match_op(batch, log, columns, *case))
        return [(*case, *group, found.get(group, 0), rows - found.get(group, 0)) for group, rows in total.items()]

    with ThreadPoolExecutor(max_workers=6) as pool:
        out = [row for rows in pool.map(run, _EVERY_MATCH) for row in rows]
    return inp.spark.createDataFrame(out, f"comp string, join_str string, {groups}matched bigint, unmatched bigint")


def match_any_comparator(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many delivered rows the log matches by user and time, for each comparator and joining word."""
    return _count_matches(Inputs(spark, data_dir), ["user_pseudo_id", "event_timestamp"], [])


def match_identity_any_comparator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same by all five identity columns, for each event type of the delivery."""
    return _count_matches(Inputs(spark, data_dir), list(IDENTITY), ["event_name"])


def inserted_rows(log: DataFrame, batch: DataFrame, events: list[str]) -> DataFrame:
    """The delivery's rows of ``events`` that the default load would insert (nested form)."""
    incoming = with_identity(batch.where(F.col("event_name").isin(events)))
    stored = identity_of_log(log.where(F.col("event_name").isin(events)))
    return anti_join_op(incoming, stored, IDENTITY).select(*batch.columns)


def dates_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report event, the dates the delivery adds rows to, with the rows added."""
    inp = Inputs(spark, data_dir)
    fresh = inserted_rows(inp.log, inp.batch, list(inp.spec.report_events))
    return fresh.groupBy("event_name", "event_date").agg(F.count("*").alias("inserted_rows"))
