"""Incrementally merge raw records into stored tables without reprocessing earlier loads.

Merges are idempotent: each takes a ``load_id`` and is a no-op if that load is already committed.
When a load updates two tables, the derived table is committed first. If the job fails between the
commits, a retry can recompute the changes from the records table and only needs to write that
table. Other loads are rejected until the partially committed load has been retried.

Stored rows track the ``load_id`` and ``action`` of their last change; see :func:`with_actions`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    try_divide,
    when,
)

from wardlight.analytics import cleaning, occupancy, warehouse
from wardlight.exports import (
    APPOINTMENTS,
    HAS_IDS,
    ROW_ORDER,
    ExportSchema,
    get_data_columns,
)
from wardlight.functions.clinical import outpatient_label
from wardlight.functions.dates import date_key, date_from_key, to_utc_date
from wardlight.operators.dedup import row_hash, first_per_key, first_record_changes
from wardlight.operators.frames import explode_variants, row_counts, stack
from wardlight.operators.joins import fits_broadcast
from wardlight.operators.timeseries import running_total
from wardlight.session import run_concurrently
from wardlight.sources.formats import HIGH_COMPRESSION_CODEC
from wardlight.sources.scratch import materialize, scratch_scope
from wardlight.sources.store import TableStore, validate_name

# Merged tables are prefixed so that they can share a store with the tables of a full build.
MERGED_STAR = {name: f"merged_{name}" for name in warehouse.STAR_TABLES}
(
    PATIENTS,
    DATES,
    DEPARTMENTS,
    APPOINTMENT_FACTS,
    ADMISSION_FACTS,
    DISCHARGE_FACTS,
    DAILY_CENSUS,
) = MERGED_STAR.values()
CLEAN_APPOINTMENTS = "merged_clean_appointments"
NO_SHOW_RATES = "merged_no_show_rates"
BED_BOARD = "merged_bed_board"
ROW_CHANGES = "merged_row_changes"
ROW_COUNTS = "merged_row_counts"

RECORD = "record"
"""Name of the hash column that identifies records with no compact natural key."""

_PATIENT_KEYS = ("patient_key",)
_APPOINTMENT_KEYS = ("patient_key", "appointment_id")
_METADATA_COLUMNS = (
    *warehouse.PATIENT_PRECEDENCE,
    "previous_beds",
    "action",
    "load_id",
)


def with_actions(df: DataFrame, load_id: str) -> DataFrame:
    """Set ``action`` to show how a merged table's latest load, ``load_id``, affected each row."""
    action = when(col("load_id") == load_id, col("action")).otherwise("kept")
    return df.withColumn("action", action).drop("load_id")


def _with_load_metadata(df: DataFrame, action: Column, load_id: str) -> DataFrame:
    return df.withColumns({"action": action, "load_id": lit(load_id)})


def _load_if_exists(store: TableStore, name: str) -> DataFrame | None:
    return store.load(name) if store.exists(name) else None


def _changes(
    store: TableStore,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (ROW_ORDER,),
    recall: Sequence[str] = (),
) -> DataFrame:
    if not store.exists(name):
        return first_record_changes(None, incoming, keys, order_by, recall)
    incoming = materialize(incoming, HIGH_COMPRESSION_CODEC)
    return first_record_changes(
        store.matching(name, incoming), incoming, keys, order_by, recall
    )


def _commit_changes(
    store: TableStore,
    name: str,
    changes: DataFrame,
    keys: Sequence[str],
    load_id: str,
    grouped: bool = True,
) -> None:
    """Upsert the first record per key. Deduplication leaves rows ``grouped`` by key unless they are reshuffled."""
    action = expr("if(previous IS NULL, 'inserted', 'replaced')")
    store.upsert(
        name,
        _with_load_metadata(changes, action, load_id).drop("previous"),
        keys,
        load_id,
        grouped=grouped,
    )


def _merge_first_records(
    store: TableStore,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    load_id: str,
) -> None:
    """Merge incoming records into a table, keeping the first record per key."""
    if not store.has_load(name, load_id):
        with scratch_scope(store.spark):
            _commit_changes(
                store,
                name,
                _changes(store, name, incoming, keys, order_by),
                keys,
                load_id,
            )


def _is_load_pending(
    store: TableStore, records_table: str, derived_tables: Iterable[str], load_id: str
) -> bool:
    """Check whether a load is still missing from ``records_table``, which is committed after ``derived_tables``."""
    committed_loads = store.load_ids(records_table)
    if validate_name(load_id) in committed_loads:
        return False
    for name in derived_tables:
        if incomplete_loads := store.load_ids(name) - committed_loads - {load_id}:
            raise RuntimeError(
                f"Load {min(incomplete_loads)!r} stopped half-way through {name}; repeat it before any other"
            )
    return True


def merge_appointment_facts(
    store: TableStore, appointments: DataFrame, load_id: str
) -> None:
    """Merge raw appointments into ``APPOINTMENT_FACTS``; a late-arriving earlier record replaces the stored one."""
    facts = warehouse.appointment_facts(
        cleaning.clean_appointments(appointments), ROW_ORDER
    )
    _merge_first_records(
        store, APPOINTMENT_FACTS, facts, _APPOINTMENT_KEYS, [ROW_ORDER], load_id
    )


def _patient_records(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    parsed = cleaning.parse_appointments(appointments), cleaning.parse_admissions(
        admissions
    )
    return warehouse.deduplicate_patient_records(*parsed)


def merge_patients(
    store: TableStore, appointments: DataFrame, admissions: DataFrame, load_id: str
) -> None:
    """Merge raw records into ``PATIENTS``; outpatient records take precedence over inpatient records."""
    patients = _patient_records(appointments, admissions)
    _merge_first_records(
        store, PATIENTS, patients, _PATIENT_KEYS, warehouse.PATIENT_PRECEDENCE, load_id
    )


def _add_departments(
    store: TableStore, clean_appointments: DataFrame, load_id: str
) -> None:
    if not store.has_load(DEPARTMENTS, load_id):
        with scratch_scope(store.spark):
            new_departments = warehouse.dim_department(
                clean_appointments, _load_if_exists(store, DEPARTMENTS)
            )
            store.append(
                DEPARTMENTS,
                _with_load_metadata(new_departments, lit("inserted"), load_id),
                load_id,
            )


def merge_departments(store: TableStore, appointments: DataFrame, load_id: str) -> None:
    """Append new locations from raw appointments to ``DEPARTMENTS``. Existing ids never change."""
    _add_departments(store, cleaning.clean_appointments(appointments), load_id)


def merge_clean_appointments(
    store: TableStore, appointments: DataFrame, load_id: str
) -> None:
    """Merge raw appointments into ``CLEAN_APPOINTMENTS``."""
    clean = cleaning.clean_appointments(appointments)
    _merge_first_records(
        store, CLEAN_APPOINTMENTS, clean, APPOINTMENTS.ids, [ROW_ORDER], load_id
    )


def merge_no_show_rates(
    store: TableStore, appointments: DataFrame, load_id: str
) -> None:
    """Merge raw appointments into ``NO_SHOW_RATES``, aggregated by UTC date and department.

    When an earlier record replaces one that was already counted, the old record is retracted, possibly
    from a different date and department. A group can therefore drop to 0 appointments.
    """
    name = NO_SHOW_RATES
    group_keys = ["date", "department_name"]
    tracked_columns = [*group_keys, "missed"]

    def update_rates(changes: DataFrame) -> None:
        new_values = {column: col(column) for column in tracked_columns}
        old_values = {column: col("previous")[column] for column in tracked_columns}
        counts = (
            changes.select(
                explode_variants({**new_values, "sign": 1}, {**old_values, "sign": -1})
            )
            .where("date IS NOT NULL")
            .groupBy(*group_keys)
            .agg(
                F.sum("sign").alias("appointments"),
                expr("sum(if(missed, sign, 0)) AS no_shows"),
            )
        )
        if store.exists(name):
            existing_counts = store.matching(name, counts).drop("no_show_rate")
            counts = (
                counts.unionByName(existing_counts)
                .groupBy(*group_keys)
                .sum()
                .toDF(*counts.columns)
            )
        store.upsert(
            name,
            counts.withColumn("no_show_rate", try_divide("no_shows", "appointments")),
            group_keys,
            load_id,
        )

    records = cleaning.clean_appointments(appointments).select(
        *APPOINTMENTS.ids,
        ROW_ORDER,
        to_utc_date(col("appointmentday")).alias("date"),
        outpatient_label("neighbourhood").alias("department_name"),
        expr("no_show_flag <=> 1 AS missed"),
    )
    if _is_load_pending(store, f"{name}_records", [name], load_id):
        with scratch_scope(store.spark):
            changes = materialize(
                _changes(
                    store,
                    f"{name}_records",
                    records,
                    APPOINTMENTS.ids,
                    recall=tracked_columns,
                )
            )
            update_rates(changes)
            store.upsert(
                f"{name}_records", changes.drop("previous"), APPOINTMENTS.ids, load_id
            )


def get_merged_table_name(export: ExportSchema) -> str:
    """Return the name of the table that :func:`merge_source_records` writes for an export."""
    return f"merged_delivered_{export.name}"


def merge_source_records(
    store: TableStore, export: ExportSchema, raw: DataFrame, load_id: str
) -> None:
    """Merge accepted source records into the export's clean table, using the same rules as the cleaners."""
    if export is APPOINTMENTS:
        parsed = cleaning.parse_appointments(raw)
        id_hash = when(col(HAS_IDS), row_hash(parsed, [HAS_IDS, *export.ids]))
        record_hash = id_hash.otherwise(row_hash(parsed, get_data_columns(parsed)))
    else:
        parsed = cleaning.with_stay_measures(cleaning.parse_admissions(raw))
        record_hash = row_hash(parsed, get_data_columns(parsed))
    records = first_per_key(
        parsed.withColumn(RECORD, record_hash).drop(HAS_IDS), [RECORD], [ROW_ORDER]
    )
    _merge_first_records(
        store, get_merged_table_name(export), records, [RECORD], [ROW_ORDER], load_id
    )


def _filter_new_stays(
    store: TableStore, records_table: str, admissions: DataFrame
) -> DataFrame:
    """Return the cleaned stays that were not in any earlier load.

    ``records_table`` stores only the hash and admission month of each known stay. Its files are
    sorted by month, and only the months present in this load are read.
    """
    clean = cleaning.clean_admissions(admissions)
    month = expr("coalesce(year(d_o_a) * 100 + month(d_o_a), 0) AS month")
    record_hash = row_hash(clean, get_data_columns(clean)).alias(RECORD)
    stays = materialize(
        clean.select(
            record_hash, month, "ward", *warehouse.SOURCE_COLUMNS["admissions"]
        ),
        HIGH_COMPRESSION_CODEC,
    )
    if not store.exists(records_table):
        return stays
    # Safe to collect: the number of months is bounded by the supported date range.
    months = stays.select(collect_set("month")).first()[0]
    existing_hashes = store.matching(records_table, stays, col("month").isin(months))
    return materialize(
        stays.join(existing_hashes, RECORD, "left_anti"), HIGH_COMPRESSION_CODEC
    )


def _upsert_stay_hashes(
    store: TableStore, records_table: str, stays: DataFrame, load_id: str
) -> None:
    store.upsert(
        records_table,
        stays.select(RECORD, "month"),
        [RECORD],
        load_id,
        sort_by=["month"],
    )


def _merge_stays(
    store: TableStore,
    name: str,
    admissions: DataFrame,
    load_id: str,
    update_table: Callable[[DataFrame], object],
) -> None:
    """Pass the stays not seen in earlier loads to ``update_table``, which commits table ``name``."""
    records_table = f"{name}_records"
    if _is_load_pending(store, records_table, [name], load_id):
        with scratch_scope(store.spark):
            stays = _filter_new_stays(store, records_table, admissions)
            update_table(stays)
            _upsert_stay_hashes(store, records_table, stays, load_id)


def _restate_census(store: TableStore, new_stays: DataFrame, load_id: str) -> DataFrame:
    existing = _load_if_exists(store, DAILY_CENSUS)
    if existing is None:
        existing = warehouse.fact_daily_census(new_stays).limit(0)
    with_date = existing.withColumn("date", date_from_key(col("date_key")))
    # Safe to broadcast: the census size is bounded by the supported date range.
    previous = broadcast(
        existing.selectExpr("date_key", "occupied_beds AS previous_beds")
    )
    action = expr(
        "if(previous_beds IS NULL, 'inserted', if(previous_beds = occupied_beds, 'kept', 'replaced'))"
    )
    census = warehouse.census_fact(occupancy.update_census(with_date, new_stays)).join(
        previous, "date_key", "left"
    )
    return _with_load_metadata(census, action, load_id)


def merge_daily_census(store: TableStore, admissions: DataFrame, load_id: str) -> None:
    """Merge raw admissions into ``DAILY_CENSUS``, with no cutoff for late-arriving records.

    Each row includes ``previous_beds``, the day's occupancy before this load.
    """

    def update_census(new_stays: DataFrame) -> None:
        store.save(DAILY_CENSUS, _restate_census(store, new_stays, load_id), load_id)

    _merge_stays(store, DAILY_CENSUS, admissions, load_id, update_census)


def merge_bed_board(store: TableStore, admissions: DataFrame, load_id: str) -> None:
    """Merge raw admissions into ``BED_BOARD``, which holds each ward's census on the days it changed.

    Only wards with new stays are recomputed, and rows are written only from each ward's earliest new date onwards.
    """
    name, ward_keys = BED_BOARD, occupancy.WARD_KEYS
    column_mapping = {"arrivals": "admissions", "departures": "discharges"}

    def update_board(new_stays: DataFrame) -> None:
        flow = occupancy.census_flow(
            occupancy.with_ward_label(new_stays), ward_keys
        ).withColumn("new", lit(1))
        if store.exists(name):
            affected_rows = store.matching(name, flow.select("ward").distinct())
            existing_flow = affected_rows.select(
                "ward", "date", *column_mapping.values(), lit(0)
            )
            flow = (
                flow.union(existing_flow)
                .groupBy("ward", "date")
                .sum()
                .toDF(*flow.columns)
            )
        board = occupancy.with_occupied_beds(flow, ward_keys).withColumn(
            "new", running_total(col("new"), ward_keys)
        )
        updates = board.where("new > 0").drop("new").withColumnsRenamed(column_mapping)
        store.upsert(name, updates, ["ward", "date"], load_id, lookup=ward_keys)

    _merge_stays(store, name, admissions, load_id, update_board)


def _find_new_dates(
    store: TableStore, appointment_date_keys: DataFrame, census: DataFrame
) -> DataFrame:
    """Return dates missing from ``DATES``. ``appointment_date_keys`` holds only keys; the census covers all stays."""
    keys = appointment_date_keys.selectExpr("explode(array(*)) AS date_key")
    keys = keys.union(census.select("date_key")).dropna().distinct()
    if store.exists(DATES):
        keys = keys.join(store.load(DATES), "date_key", "left_anti")
    return warehouse.build_date_attributes(
        keys.select(date_from_key(col("date_key")).alias("date"))
    )


def _compute_changes_with_previous(
    store: TableStore,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute the changes to a table, with each replaced row's non-key values in ``previous``.

    ``incoming`` is read more than once and is not materialized here, so it should come from a saved table.
    """
    value_columns = incoming.drop(*keys, *order_by).columns
    if not store.exists(name):
        return first_record_changes(None, incoming, keys, order_by, value_columns)
    return materialize(
        first_record_changes(
            store.matching(name, incoming), incoming, keys, order_by, value_columns
        ),
        HIGH_COMPRESSION_CODEC,
    )


def _count_row_changes(store: TableStore, name: str, staged: DataFrame) -> DataFrame:
    """Count the rows a write adds to and removes from a star schema table. Call before any rows are replaced."""
    if name not in (PATIENTS, APPOINTMENT_FACTS, DAILY_CENSUS) or not store.exists(
        name
    ):
        return staged.selectExpr("count(*) AS rows_added", "0L AS rows_removed")
    if name != DAILY_CENSUS:
        # Keys are unique, so each row only needs to be compared with the row it replaces.
        value_columns = staged.select("previous.*").drop(*_METADATA_COLUMNS).columns
        is_unchanged = " AND ".join(
            f"{column} <=> previous.{column}" for column in value_columns
        )
        changed = staged.where(f"previous IS NULL OR NOT ({is_unchanged})")
        return changed.selectExpr(
            "count(*) AS rows_added", "count(previous) AS rows_removed"
        )
    # A restated census includes every stored date and has already been compared with the stored rows.
    return staged.selectExpr(
        "count_if(action != 'kept') AS rows_added",
        "count_if(action = 'replaced') AS rows_removed",
    )


def merge_warehouse(
    store: TableStore, appointments: DataFrame, admissions: DataFrame, load_id: str
) -> None:
    """Merge one load of both exports into all seven tables of ``MERGED_STAR``.

    The three dimensions are committed before the fact tables, so readers never see a dangling foreign key.
    Added and removed row counts are saved to ``ROW_CHANGES`` before any rows are replaced, so they
    survive a failure and retry. Table row counts are saved to ``ROW_COUNTS`` afterwards.
    An initial load replaces nothing, so its table row counts also serve as its added row counts.
    """
    records_table = f"{DAILY_CENSUS}_records"
    if not _is_load_pending(
        store, records_table, [*MERGED_STAR.values(), ROW_CHANGES, ROW_COUNTS], load_id
    ):
        return
    is_initial_load = not any(
        store.has_other_writes(name, load_id) for name in MERGED_STAR.values()
    )

    def prepare_appointment_changes() -> tuple[DataFrame, DataFrame, bool]:
        clean = cleaning.clean_appointments(appointments).select(
            *warehouse.SOURCE_COLUMNS["appointments"]
        )
        clean = materialize(clean.drop("age", "gender"), HIGH_COMPRESSION_CODEC)
        # Only an initial load keeps every clean record, so only then can one pass find both locations and dates.
        dim_source = (
            materialize(warehouse.summarise_locations_and_dates(clean))
            if is_initial_load
            else clean
        )
        _add_departments(store, dim_source, load_id)
        departments = store.load(DEPARTMENTS)
        facts = warehouse.fact_appointments(clean, departments, ROW_ORDER)
        # A broadcast join is cheap to recompute and preserves the partitioning from cleaning, unlike a shuffle join.
        grouped = fits_broadcast(departments)
        facts = facts if grouped else materialize(facts, HIGH_COMPRESSION_CODEC)
        facts = _compute_changes_with_previous(
            store, APPOINTMENT_FACTS, facts, _APPOINTMENT_KEYS, [ROW_ORDER]
        )
        if is_initial_load:
            date_keys = dim_source.select(
                *[
                    date_key(to_utc_date(col(column)))
                    for column in ("appointmentday", "scheduledday")
                ]
            )
        else:
            date_keys = facts.select("appointment_date_key", "scheduled_date_key")
        return facts, date_keys, grouped

    def prepare_patient_changes() -> DataFrame:
        incoming = materialize(
            _patient_records(appointments, admissions), HIGH_COMPRESSION_CODEC
        )
        return _compute_changes_with_previous(
            store, PATIENTS, incoming, _PATIENT_KEYS, warehouse.PATIENT_PRECEDENCE
        )

    def prepare_stays_and_census() -> tuple[DataFrame, DataFrame]:
        stays = _filter_new_stays(store, records_table, admissions)
        return stays, materialize(_restate_census(store, stays, load_id))

    def save_counts(name: str, counts: DataFrame) -> None:
        store.append(name, counts.withColumn("load_id", lit(load_id)), load_id)

    def run_in_parallel(*tasks: Callable) -> Iterable:
        return run_concurrently(store.spark, dict(enumerate(tasks))).values()

    with scratch_scope(store.spark):
        (facts, date_keys, grouped), (stays, census), patients = run_in_parallel(
            prepare_appointment_changes,
            prepare_stays_and_census,
            prepare_patient_changes,
        )
        staged = {
            PATIENTS: patients,
            DATES: materialize(_find_new_dates(store, date_keys, census)),
            DEPARTMENTS: store.load(DEPARTMENTS).where(col("load_id") == load_id),
            APPOINTMENT_FACTS: facts,
            ADMISSION_FACTS: warehouse.fact_admissions(stays),
            DISCHARGE_FACTS: warehouse.fact_discharges(stays),
            DAILY_CENSUS: census,
        }
        if not is_initial_load:
            changes = {
                name: _count_row_changes(store, target, staged[target])
                for name, target in MERGED_STAR.items()
            }
            save_counts(ROW_CHANGES, stack(changes, "table_name"))
        run_in_parallel(
            partial(_commit_changes, store, PATIENTS, patients, _PATIENT_KEYS, load_id),
            partial(store.append, DATES, staged[DATES], load_id),
        )
        run_in_parallel(
            partial(
                _commit_changes,
                store,
                APPOINTMENT_FACTS,
                facts,
                _APPOINTMENT_KEYS,
                load_id,
                grouped,
            ),
            partial(store.append, ADMISSION_FACTS, staged[ADMISSION_FACTS], load_id),
            partial(store.append, DISCHARGE_FACTS, staged[DISCHARGE_FACTS], load_id),
            partial(store.save, DAILY_CENSUS, census, load_id),
        )
        counts = row_counts(load_merged_star(store), "table_name")
        if is_initial_load:
            counts = materialize(counts)
            save_counts(
                ROW_CHANGES,
                counts.selectExpr(
                    "table_name", "row_count AS rows_added", "0L AS rows_removed"
                ),
            )
        save_counts(ROW_COUNTS, counts)
        _upsert_stay_hashes(store, records_table, stays, load_id)


def load_merged_star(store: TableStore) -> warehouse.StarSchema:
    """Load the tables written by :func:`merge_warehouse`, with the same names and columns as a full build."""
    return {
        name: store.load(merged_name).drop(*_METADATA_COLUMNS)
        for name, merged_name in MERGED_STAR.items()
    }


def warehouse_changes(store: TableStore, load_id: str) -> DataFrame:
    """Return each star schema table's row counts before and after a load, and the numbers added and removed.

    An updated row counts as both added and removed. Reads the counts that :func:`merge_warehouse` saved for the load.
    """
    if not store.has_load(ROW_COUNTS, load_id):
        raise KeyError(f"No row counts have been saved for load {load_id!r}")
    changes, counts = (
        store.load(name).where(col("load_id") == load_id)
        for name in (ROW_CHANGES, ROW_COUNTS)
    )
    return changes.join(counts, "table_name").selectExpr(
        "table_name",
        "row_count - rows_added + rows_removed AS rows_before",
        "rows_added",
        "rows_removed",
        "row_count AS rows_after",
    )
