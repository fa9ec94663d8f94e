"""Named jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as Parquet (``<name>.parquet``):
``landing_files`` and ``shipment_landing`` (the landing folder's manifest
and lines), ``shipment_fact``, ``load_ledger``, ``dq_runs``,
``carrier_dim``, ``warehouse_dim``, ``carrier_changes`` and
``warehouse_changes``. Jobs that write (the load, dimension merges, the
calendar, the stream) write into a new folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublake.functions.dates import parse_ship_timestamp
from hublake.functions.text import null_missing_tokens
from hublake.operators import (
    audit, dimensions, enrich, files, forecast, quality, reports, restate, synthetic)
from hublake.plans import corrections, daily_export, star_schema
from hublake.plans import feed as feed_plan
from hublake.plans import dimensions as dim_plan
from hublake.plans import load as load_plan
from hublake.plans.warehouse import Warehouse
from hublake.schemas import LANDING_COLUMNS
from hublake.session import ensure_checkpoint_dir, scratch_folder
from hublake.sources.landing_csv import landing_from_csv_folder
from hublake.sources.text_files import write_text_files
from hublake.streaming import ingest
from hublake.sources.tables import (
    MALFORMED, LandingSource, landing_from_tables, read_table, stored_from_tables)

# Clock reading stamped on audit rows by the jobs below, so reruns compare
# equal; a production run passes its own start time.
DEFAULT_RUN_TIME = dt.datetime(2027, 1, 1, 6, 0, 0)


# -- landing inputs -----------------------------------------------------------

def _landing(spark: SparkSession, folder: str) -> LandingSource:
    return landing_from_tables(spark, folder)


def _pending_detail(spark: SparkSession, folder: str, with_rows: bool = False) -> DataFrame:
    src = _landing(spark, folder)
    return files.pending_files_detail(src.files, src.lines if with_rows else None,
                                      read_table(spark, folder, "load_ledger"))


def _scanned(spark: SparkSession, folder: str) -> DataFrame:
    src = _landing(spark, folder)
    pending = files.pending_files_detail(src.files, None, read_table(spark, folder, "load_ledger"))
    return quality.scan_lines_detail(src.lines, files.accepted_files(pending))


def _classified(spark: SparkSession, folder: str, arrival_order: bool = False) -> DataFrame:
    """Every line of the accepted pending files with its flags, outcome and reason.

    The per-file flags are pinned with a reliable checkpoint before the
    cross-file id checks, which read them twice more; without it the landing
    scan and the dedup join would run three times.
    """
    stored = stored_from_tables(spark, folder)
    committed = audit.committed_shipments(stored.fact, stored.ledger)
    ensure_checkpoint_dir(spark)
    flagged = quality.flag_lines(_scanned(spark, folder), stored.warehouse_dim,
                                 stored.carrier_dim).checkpoint(eager=True)
    return quality.resolve_outcomes(flagged, committed, arrival_order)


# -- file gating --------------------------------------------------------------

def discover_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment landing files the loader considers, in name order."""
    return files.discover_landing_files(read_table(spark, folder, "landing_files"))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered files not yet loaded, accepted or rejected by their header."""
    return _pending_detail(spark, folder, with_rows=True).select(
        "file_name", "missing", "accepted", "rows")


def reject_incomplete_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pending files rejected whole for a missing required column."""
    return files.reject_incomplete_files(_pending_detail(spark, folder))


def add_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """source_file and load_batch_id per accepted pending file."""
    return enrich.add_lineage(files.accepted_files(_pending_detail(spark, folder)))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the depots' CSV texts as files of their names and read the folder's lines back."""
    landing = scratch_folder(spark, "depot-files")
    write_text_files(read_table(spark, folder, "landing_csv"), landing)
    lines = landing_from_csv_folder(spark, landing).lines
    return lines.select("source_file", "line_no",
                        *[null_missing_tokens(F.col(c)).alias(c) for c in LANDING_COLUMNS],
                        F.col(MALFORMED).isNotNull().alias("malformed"))


# -- line rules ----------------------------------------------------------------

def scan_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of accepted pending files, by column name, missing tokens as null."""
    return _scanned(spark, folder).drop("_landed_at", MALFORMED)


def dedup_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed as later repeats of a shipment_id within their file, with the line kept."""
    return quality.dedup_shipments(_scanned(spark, folder))


def reject_missing_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that survive dedup but have no customer id (missing-value tokens count as missing)."""
    return quality.reject_missing_customer(_scanned(spark, folder))


def reject_negative_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Lines surviving dedup and the customer check whose weight is missing, not a plain number, or negative."""
    return quality.reject_negative_weight(_scanned(spark, folder))


def validate_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Lines passing the first three rules whose warehouse or carrier name is in no dimension version."""
    return quality.validate_master_data(_scanned(spark, folder),
                                        read_table(spark, folder, "warehouse_dim"),
                                        read_table(spark, folder, "carrier_dim"))


def classify_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per line of the accepted pending files (autocorrected, rejected, quarantined, loaded) and the rule behind it."""
    return quality.classify_rows(_classified(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that would load but whose shipment_id is already stored or loads from an earlier-named file."""
    return quality.check_primary_key(_classified(spark, folder))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load; return the lines it put in quarantine, with reason and raw values as JSON."""
    wh = _warehouse_over(spark, folder, "quarantine")
    load_plan.load_shipments(_landing(spark, folder), wh, DEFAULT_RUN_TIME)
    return wh.quarantine()


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load; return the summary rows it appended.

    Per accepted pending file: lines read, loaded, quarantined, rejected and autocorrected.
    """
    wh = _warehouse_over(spark, folder, "dq-summary")
    return load_plan.load_shipments(_landing(spark, folder), wh, DEFAULT_RUN_TIME).summary.drop("run_id")


def record_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load; return the ledger rows it appended last, one per accepted file."""
    wh = _warehouse_over(spark, folder, "ledger")
    return load_plan.load_shipments(_landing(spark, folder), wh, DEFAULT_RUN_TIME).ledger_rows


# -- per-line enrichment --------------------------------------------------------

def derive_ship_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Ship timestamp and date key parsed from each line's shipment_date, and whether it parsed."""
    return enrich.derive_ship_dates(_scanned(spark, folder))


def normalize_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's currency code: INR when missing, letters upper-cased, spaces kept."""
    return enrich.normalize_currency_lines(_scanned(spark, folder))


def apply_fuel_surcharge(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a plain-number cost: the cost and the cost with the 8% fuel surcharge, to the cent."""
    return enrich.surcharge_lines(_scanned(spark, folder))


def convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a plain-number cost: currency, rate and the surcharged cost in US dollars."""
    return enrich.usd_lines(_scanned(spark, folder))


def derive_exception_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's status and exception flag (true unless the status is exactly 'Delivered')."""
    return enrich.exception_flag_lines(_scanned(spark, folder))


def _known_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned lines whose warehouse and carrier names are both known."""
    marked = quality.mark_known_names(_scanned(spark, folder),
                                      read_table(spark, folder, "warehouse_dim"),
                                      read_table(spark, folder, "carrier_dim"))
    return marked.filter(F.col("warehouse_known") & F.col("carrier_known"))


def lookup_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys per line with known names, earliest version of each entity."""
    wh = read_table(spark, folder, "warehouse_dim")
    car = read_table(spark, folder, "carrier_dim")
    return (enrich.lookup_surrogate_keys(_known_lines(spark, folder), wh, car)
            .select("source_file", "line_no", "warehouse_key", "carrier_key"))


def lookup_dimension_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys per line with known names, version valid on the ship date."""
    wh = read_table(spark, folder, "warehouse_dim")
    car = read_table(spark, folder, "carrier_dim")
    known = _known_lines(spark, folder)
    dated = known.withColumn(
        "date_key", F.to_date(parse_ship_timestamp(F.col("shipment_date"))))
    return (enrich.lookup_dimension_as_of(dated, wh, car)
            .select("source_file", "line_no", "date_key", "warehouse_key", "carrier_key"))


# -- stored warehouse checks ------------------------------------------------------

def committed_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as readers should see it: rows of batches recorded in the ledger only."""
    return audit.committed_shipments(read_table(spark, folder, "shipment_fact"),
                                     read_table(spark, folder, "load_ledger"))


def unfinished_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches in the fact whose file is missing from the ledger: output of a stopped load."""
    return audit.unfinished_batches(read_table(spark, folder, "shipment_fact"),
                                    read_table(spark, folder, "load_ledger"))


def reconcile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger row: whether the ledger count, the dq summary and the fact agree."""
    return audit.reconcile_loads(read_table(spark, folder, "load_ledger"),
                                 read_table(spark, folder, "dq_runs"),
                                 read_table(spark, folder, "shipment_fact"))


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows breaking the declared schema: null or repeated ids, null flags, over-long text."""
    return audit.conform_to_schema(read_table(spark, folder, "shipment_fact"))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose warehouse, carrier or date key points at nothing."""
    fact = read_table(spark, folder, "shipment_fact")
    calendar = dimensions.build_date_dimension(fact)
    return audit.check_foreign_keys(fact, read_table(spark, folder, "warehouse_dim"),
                                    read_table(spark, folder, "carrier_dim"), calendar)


def validate_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension versions whose history overlaps, leaves a gap, reverses or has a wrong current flag."""
    return dimensions.validate_dimension_history(read_table(spark, folder, "carrier_dim"),
                                                 read_table(spark, folder, "warehouse_dim"))


# -- reports ------------------------------------------------------------------------

def _fact(spark, folder):
    return read_table(spark, folder, "shipment_fact")


def warehouse_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments and USD freight cost per warehouse name and ship month."""
    return reports.warehouse_monthly_volume(_fact(spark, folder),
                                            read_table(spark, folder, "warehouse_dim"))


def top_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments and USD freight cost per carrier name, busiest first."""
    return reports.top_carriers(_fact(spark, folder), read_table(spark, folder, "carrier_dim"))


def exception_rate_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Exception count and rate in percent per warehouse name."""
    return reports.exception_rate_by_warehouse(_fact(spark, folder),
                                               read_table(spark, folder, "warehouse_dim"))


def exception_rate_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Exception count and rate in percent per carrier name."""
    return reports.exception_rate_by_carrier(_fact(spark, folder),
                                             read_table(spark, folder, "carrier_dim"))


def exception_rate_by_warehouse_month(spark: SparkSession, folder: str) -> DataFrame:
    """Exception count and rate per warehouse name and ship month."""
    return reports.exception_rate_by_warehouse_month(_fact(spark, folder),
                                                     read_table(spark, folder, "warehouse_dim"))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment volume and USD cost per ship month over the whole fact."""
    return reports.monthly_summary(_fact(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Volume change in percent against the previous month that has data."""
    return reports.month_over_month_growth(_fact(spark, folder))


def dq_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file data-quality counters of past loads, newest run first."""
    return reports.dq_history(read_table(spark, folder, "dq_runs"))


def dq_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counters per month of load run, with the share of lines lost."""
    return reports.dq_monthly_trend(read_table(spark, folder, "dq_runs"))


def warehouse_monthly_volume_current_names(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly shipments and USD cost per warehouse, labelled with its current name."""
    return reports.warehouse_monthly_volume_current_names(
        _fact(spark, folder), read_table(spark, folder, "warehouse_dim"))


def carrier_tier_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly shipments and USD cost per carrier service tier of the referenced version."""
    return reports.carrier_tier_monthly_volume(_fact(spark, folder),
                                               read_table(spark, folder, "carrier_dim"))


def region_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly shipments and USD cost per warehouse region of the referenced version."""
    return reports.region_monthly_volume(_fact(spark, folder),
                                         read_table(spark, folder, "warehouse_dim"))


# -- jobs that write --------------------------------------------------------------

def _warehouse_over(spark: SparkSession, folder: str, purpose: str, with_quarantine: bool = False) -> Warehouse:
    """A warehouse writing under a new shared scratch folder, over the stored tables."""
    return Warehouse(spark, scratch_folder(spark, purpose), base=stored_from_tables(spark, folder, with_quarantine))


def load_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load once; return the fact rows it appended."""
    wh = _warehouse_over(spark, folder, "load")
    return load_plan.load_shipments(_landing(spark, folder), wh, DEFAULT_RUN_TIME).fact_rows


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the load over a fact holding a stopped run's rows; return the whole fact.

    Rows of unfinished batches are not committed, so they drop out of the
    fact view and their files load again with the other pending files.
    """
    wh = _warehouse_over(spark, folder, "resume")
    load_plan.load_shipments(_landing(spark, folder), wh, DEFAULT_RUN_TIME)
    return wh.fact()


def _merged_dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Warehouse and carrier dimension with their change rows merged in."""
    return apply_warehouse_changes(spark, folder), apply_carrier_changes(spark, folder)


def restate_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Point stored shipments at the dimension versions valid on their ship dates; return the changes."""
    return corrections.restate_fact_keys(_warehouse_over(spark, folder, "keys"), *_merged_dimensions(spark, folder))


def restate_usd_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Correct stored US dollar costs by the present rates; return the changes."""
    return corrections.restate_usd_costs(_warehouse_over(spark, folder, "costs"))


def release_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load quarantined lines that merged master data makes good; return their fact rows."""
    wh = _warehouse_over(spark, folder, "release", with_quarantine=True)
    return corrections.release_quarantine(wh, *_merged_dimensions(spark, folder))


def reload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every loaded file that is still in the landing folder again; return the rows that replace theirs."""
    return corrections.reload_files(_warehouse_over(spark, folder, "reload"), _landing(spark, folder), DEFAULT_RUN_TIME)


def create_star_schema(spark: SparkSession, folder: str, namespace: str = "hublake_star") -> DataFrame:
    """Publish the warehouse as catalog tables; return what each column of each table holds."""
    wh = _warehouse_over(spark, folder, "star", with_quarantine=True)
    star_schema.publish(wh, namespace)
    return star_schema.contents(spark, namespace)


def verify_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments of loaded files whose landing line no longer agrees with the stored fact."""
    stored, landing = stored_from_tables(spark, folder), _landing(spark, folder)
    loaded = files.shipment_files(landing.files).join(stored.ledger.select("file_name"), "file_name", "left_semi")
    complete = loaded.filter(F.size(files.missing_required(F.col("header"))) == 0)
    return restate.verify_loaded_files(landing.lines, complete, stored.fact, stored.warehouse_dim, stored.carrier_dim)


def load_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the depots' CSV texts to a folder, load it as a stream and return the loaded fact rows."""
    wh = _warehouse_over(spark, folder, "depots")
    landing = wh.path("depot_files")
    write_text_files(read_table(spark, folder, "landing_csv"), landing)
    query = ingest.start_folder_ingest_stream(
        spark, landing, wh, checkpoint=wh.path("_stream_checkpoint"), clock=lambda: DEFAULT_RUN_TIME,
        arrival_order=False)
    query.awaitTermination()
    return ingest.streamed_fact(wh)


def apply_carrier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge carrier change rows into the carrier dimension; write and return it."""
    path = scratch_folder(spark, "carrier-dim")
    return dim_plan.merge_carrier_changes(read_table(spark, folder, "carrier_dim"),
                                          read_table(spark, folder, "carrier_changes"), path)


def apply_warehouse_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge warehouse change rows into the warehouse dimension; write and return it."""
    path = scratch_folder(spark, "warehouse-dim")
    return dim_plan.merge_warehouse_changes(read_table(spark, folder, "warehouse_dim"),
                                            read_table(spark, folder, "warehouse_changes"), path)


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Extend a (new) calendar table to July 2026 and every fact date; return it."""
    path = scratch_folder(spark, "calendar")
    return dim_plan.extend_calendar(spark, _fact(spark, folder), path)


def _run_stream(spark: SparkSession, folder: str) -> Warehouse:
    """Replay the landing manifest through the ingest stream until it is drained."""
    wh = _warehouse_over(spark, folder, "stream")
    manifest = wh.path("landing_manifest")
    read_table(spark, folder, "landing_files").write.parquet(manifest)
    query = ingest.start_ingest_stream(
        spark, manifest, read_table(spark, folder, "shipment_landing"), wh,
        checkpoint=wh.path("_stream_checkpoint"), available_now=True,
        clock=lambda: DEFAULT_RUN_TIME)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return wh


def incremental_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows loaded by the ingest stream once every file has arrived."""
    return ingest.streamed_fact(_run_stream(spark, folder))


def streaming_dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counters the ingest stream recorded, one row per loaded file."""
    return ingest.streaming_dq_rows(_run_stream(spark, folder))


def streaming_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume over the committed fact plus everything the stream loaded."""
    wh = _run_stream(spark, folder)
    return ingest.live_monthly_volume(wh)


def generate_shipment_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default 15-day feed from the current dimension names and write its CSVs.

    The files go to a new folder under the shared checkpoint folder; the
    generated lines are returned.
    """
    feed = synthetic.generate_shipment_feed(spark, read_table(spark, folder, "warehouse_dim"),
                                            read_table(spark, folder, "carrier_dim"))
    feed_plan.write_feed_csv(feed, scratch_folder(spark, "feed"))
    return feed


# -- further reports ----------------------------------------------------------------

def rule_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per outcome and reason for the files this run would load."""
    return reports.rule_breakdown(_classified(spark, folder))


def landing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after their named day the shipment files landed."""
    return files.landing_delays(read_table(spark, folder, "landing_files"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with most shipments and their share of all shipments."""
    return reports.top_customers(_fact(spark, folder))


def carrier_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered shipments per carrier name and ship month."""
    return reports.carrier_on_time_rate(_fact(spark, folder), read_table(spark, folder, "carrier_dim"))


def quarantine_by_reason_month(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per reason and month, to see which defects grow."""
    return reports.quarantine_by_reason_month(read_table(spark, folder, "shipment_quarantine"))


def forecast_warehouse_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Expected shipments per warehouse and day over four weeks."""
    return forecast.forecast_warehouse_volume(committed_shipments(spark, folder),
                                              read_table(spark, folder, "warehouse_dim"))


def uncommitted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows left by stopped load runs, per run and file, for clean-up."""
    return audit.uncommitted_runs(read_table(spark, folder, "fact_writes"),
                                  read_table(spark, folder, "load_ledger"))


def write_daily_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the committed shipments as one CSV file per ship day; return them as read back."""
    target = scratch_folder(spark, "daily-csv")
    daily_export.write_daily_csv(committed_shipments(spark, folder), target)
    return daily_export.read_daily_csv(spark, target)
