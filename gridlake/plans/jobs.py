"""Runnable jobs: each takes a session and the folder holding the landed
tables (one ``<name>.parquet`` per table) and returns a DataFrame.

Jobs that write tables write them under a new run folder in the session's
shared folder, register them in their zone and return what was written,
read back.  The business date of every job is ``AS_OF`` unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.operators import active
from gridlake.operators import activities as act
from gridlake.operators import attributes as attr
from gridlake.operators import billing as bil
from gridlake.operators import calibration as cal
from gridlake.operators import changes as chg
from gridlake.operators import churn, communities
from gridlake.operators import documents
from gridlake.operators import explore as exp
from gridlake.operators import generate as gen
from gridlake.operators import graph
from gridlake.operators import quality as qual
from gridlake.operators import readings
from gridlake.operators import segments as seg
from gridlake.operators import settlement, survival, versions
from gridlake.operators import conform as cf
from gridlake.operators.conform import conform
from gridlake.plans import lake
from gridlake.plans.workspace import lasting_folder, run_folder
from gridlake.sources import insert_dump as dump
from gridlake.sources.catalog import register_table, scan_table
from gridlake.sources.files import scan_parquet, write_parquet_overwrite
from gridlake.sources.tables import read_conformed, read_conformed_tables, read_landing, read_table, stream_source

AS_OF = "2025-01-01"

ATTRIBUTE_INPUTS = ["business_partner", "contract", "supplier_switch", "billing", "payment"]


def _attributes(spark: SparkSession, root: str) -> DataFrame:
    t = read_conformed_tables(spark, root, ATTRIBUTE_INPUTS)
    return attr.customer_attributes(t["business_partner"], t["contract"], t["supplier_switch"], t["billing"],
                                    t["payment"])


def _write_refined(spark: SparkSession, df: DataFrame, table: str, files: int | None = None) -> DataFrame:
    folder = run_folder(spark, "refined")
    path = f"{folder}/{table}"
    write_parquet_overwrite(df, path, files)
    register_table(spark, "refined", table, path, location=folder, schema=df.schema)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- refined tables


def customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Builds the attribute table, writes it to the refined zone and returns it."""
    return _write_refined(spark, _attributes(spark, root), "customer_attributes")


def customer_activities(spark: SparkSession, root: str) -> DataFrame:
    """Builds the activity log, writes it to the refined zone and returns it."""
    return _write_refined(spark, act.customer_activities(read_conformed_tables(spark, root)), "customer_activities")


def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The activity log with the partner number on every row."""
    return act.customer_timeline(read_conformed_tables(spark, root))


# ---------------------------------------------------------------- conform


def _conform_job(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return cf.drop_null_fields(conform(read_landing(spark, root, table), table))

    job.__name__ = f"conform_{table}"
    job.__doc__ = f"Trusted form of the landed {table} table; all-NULL columns are left out."
    return job


conform_billing = _conform_job("billing")
conform_contract = _conform_job("contract")
conform_payment = _conform_job("payment")
conform_partner = _conform_job("business_partner")
conform_switch = _conform_job("supplier_switch")
conform_consumption = _conform_job("consumption_monthly")


# ---------------------------------------------------------------- attribute extensions


def yearly_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean yearly billed amount and kWh per customer, over the calendar years with bills."""
    return attr.yearly_averages(read_conformed(spark, root, "billing"))


def monthly_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly billed amount and kWh per customer, over the calendar months with bills."""
    return attr.monthly_averages(read_conformed(spark, root, "billing"))


def customer_debt(spark: SparkSession, root: str) -> DataFrame:
    """Total billed minus total paid per customer found in bills or payments."""
    return attr.customer_debt(read_conformed(spark, root, "billing"), read_conformed(spark, root, "payment"))


def customer_attributes_extended(spark: SparkSession, root: str) -> DataFrame:
    """The attribute table plus first-contract dates, years as customer, averages and debt."""
    t = read_conformed_tables(spark, root, ATTRIBUTE_INPUTS)
    return attr.customer_attributes_extended(t["business_partner"], t["contract"], t["supplier_switch"],
                                             t["billing"], t["payment"], AS_OF)


# ---------------------------------------------------------------- billing rules


DEBT_DAYS = 90


def billing_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Monthly billing dates of every contract up to its end or the business date."""
    return bil.billing_schedule(read_conformed(spark, root, "contract"), AS_OF)


def rate_bills(spark: SparkSession, root: str) -> DataFrame:
    """Prices every meter reading as a bill with the customer profile's rate."""
    t = read_conformed_tables(spark, root, ["consumption_monthly", "business_partner", "contract"])
    return bil.rate_bills(t["consumption_monthly"], t["business_partner"], t["contract"],
                          read_table(spark, root, "customer_profiles"))


def consumption_from_bills(spark: SparkSession, root: str) -> DataFrame:
    """One monthly meter reading per bill, with the bill's date and kWh."""
    return bil.consumption_from_bills(read_conformed(spark, root, "billing"))


def payable_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills at least ``DEBT_DAYS`` old on the business date, with their age."""
    return bil.payable_bills(read_conformed(spark, root, "billing"), AS_OF, DEBT_DAYS)


def unpaid_overdue_bills(spark: SparkSession, root: str) -> DataFrame:
    """Payable bills that no payment refers to."""
    return bil.unpaid_overdue_bills(read_conformed(spark, root, "billing"), read_conformed(spark, root, "payment"),
                                    AS_OF, DEBT_DAYS)


def bills_before_switch(spark: SparkSession, root: str) -> DataFrame:
    """Bills of switched contracts dated before the first switch; other contracts keep all bills."""
    return bil.bills_before_switch(read_conformed(spark, root, "billing"),
                                   read_conformed(spark, root, "supplier_switch"), scope="contract")


def bills_before_switch_customer(spark: SparkSession, root: str) -> DataFrame:
    """Once a customer switched, only its switched contracts' bills before the switch remain."""
    return bil.bills_before_switch(read_conformed(spark, root, "billing"),
                                   read_conformed(spark, root, "supplier_switch"), scope="customer")


def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bills against meter readings per contract and date, with a match status."""
    return bil.billing_reconciliation(read_conformed(spark, root, "billing"),
                                      read_conformed(spark, root, "consumption_monthly"))


def bill_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's bills numbered in date order."""
    bills = read_conformed(spark, root, "billing").select(
        "b_business_partner_no", "b_billing_no", "b_billing_date", "b_billing_amount")
    return bil.order_by_date(bills, "b_business_partner_no", "b_billing_date", "b_billing_no",
                             tie_breakers=("b_billing_amount",))


def payment_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's payments numbered in date order."""
    pays = read_conformed(spark, root, "payment").select(
        "p_business_partner_no", "p_payment_no", "p_billing_no", "p_payment_date", "p_payment_amount")
    return bil.order_by_date(pays, "p_business_partner_no", "p_payment_date", "p_payment_no",
                             tie_breakers=("p_billing_no", "p_payment_amount"))


def schedule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates without a bill and bills off the calendar, per contract."""
    return bil.schedule_gaps(read_conformed(spark, root, "contract"), read_conformed(spark, root, "billing"), AS_OF)


def debt_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Open billed amount per customer by age band on the business date."""
    return bil.debt_ageing(read_conformed(spark, root, "billing"), read_conformed(spark, root, "payment"), AS_OF)


def _distinct_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A conformed table in which rows landed identically count once."""
    return conform(read_landing(spark, root, name).distinct(), name)


def billing_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Metered energy never billed and bills without a reading, priced per contract and year."""
    return bil.billing_leakage(_distinct_rows(spark, root, "billing"), _distinct_rows(spark, root, "consumption_monthly"),
                               read_conformed(spark, root, "business_partner"),
                               read_table(spark, root, "customer_profiles"))


# ---------------------------------------------------------------- profile calibration


LAST_FULL_YEAR = 2024


def calibrate_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile settings as the landed customers of each type show them."""
    t = read_conformed_tables(spark, root, ["business_partner", "contract", "supplier_switch"])
    return cal.calibrate_profiles(t["business_partner"], t["contract"], t["supplier_switch"],
                                  _distinct_rows(spark, root, "billing"), _distinct_rows(spark, root, "payment"))


def switch_churn_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of running contracts that switched supplier, per profile and calendar year."""
    t = read_conformed_tables(spark, root, ["business_partner", "contract", "supplier_switch"])
    return cal.switch_churn_by_profile(t["contract"], t["business_partner"], t["supplier_switch"],
                                       read_table(spark, root, "customer_profiles"), LAST_FULL_YEAR)


def customer_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes one JSON search document per customer, one per line, registers
    the folder as the refined document table and returns the documents."""
    folder = run_folder(spark, "customer-documents")
    path = f"{folder}/customer_documents"
    documents.customer_documents(read_conformed_tables(spark, root)).write.json(path)
    register_table(spark, "refined", "customer_documents", path, fmt="json", location=folder,
                   schema=StructType.fromDDL(documents.DOCUMENT_SCHEMA))
    return scan_table(spark, "refined", "customer_documents")


# ---------------------------------------------------------------- quality and exploration


def switch_reasons_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Supplier switches and switching contracts per year and normalised reason."""
    return qual.switch_reasons_by_year(read_conformed(spark, root, "supplier_switch"))


def kwh_band_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate kWh percentiles per customer type, to calibrate consumption bands."""
    return qual.kwh_band_quantiles(read_conformed(spark, root, "billing"),
                                   read_conformed(spark, root, "business_partner"))


def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, conflicting keys and unreadable text per landed table."""
    return qual.landing_quality_report({n: read_landing(spark, root, n) for n in qual.LANDING_CHECKS})


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Child rows per table and partner number that has no partner row."""
    children = {n: read_landing(spark, root, n) for n in qual.CHILD_KEYS}
    return qual.orphan_child_rows(read_landing(spark, root, "business_partner"), children)


DESCRIBED_TABLES = ["business_partner", "contract", "billing", "payment", "supplier_switch", "consumption_monthly",
                    "contract_changes", "legacy_dump", "customer_profiles", "relation_weights"]


# DuckDB statement of the table description, stated from the stored schemas.
DESCRIBE_TABLES_SQL = qual._describe_sql(DESCRIBED_TABLES)


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """Type, position, row and non-NULL counts of every column of the landed tables."""
    from functools import reduce

    parts = [qual.describe_table(read_table(spark, root, n), n) for n in DESCRIBED_TABLES]
    return reduce(DataFrame.unionAll, parts)


def drop_null_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which conformed columns hold no value and would be dropped, with their counts."""
    from functools import reduce

    from gridlake.operators.conform import null_field_report
    from gridlake.schemas import trusted_name

    parts = [null_field_report(read_conformed(spark, root, n), trusted_name(n)) for n in qual.LANDING_CHECKS]
    return reduce(DataFrame.unionAll, parts)


def quarantine_bad_bills(spark: SparkSession, root: str) -> DataFrame:
    """Writes clean bills to a trusted bill table and unreadable ones to a
    quarantine table; returns the quarantine.  Both are registered in the
    zone ``quarantine``, apart from the trusted zone's complete bill table."""
    from gridlake.sources.files import write_parquet_append

    clean, bad = qual.split_bad_bills(read_landing(spark, root, "billing"))
    folder = run_folder(spark, "quarantine")
    write_parquet_append(conform(clean, "billing"), f"{folder}/trusted_table_billing")
    write_parquet_append(bad, f"{folder}/quarantine_table_billing")
    for table in ("trusted_table_billing", "quarantine_table_billing"):
        register_table(spark, "quarantine", table, f"{folder}/{table}", location=folder)
    return spark.read.parquet(f"{folder}/quarantine_table_billing")


def preview_top_consumers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty attribute rows with the highest average kWh per bill."""
    top = exp.preview(_attributes(spark, root), 20,
                      [F.col("avg_kwh").desc_nulls_last(), F.col("business_partner_no").asc_nulls_last()])
    return top.select("rank", "business_partner_no", "business_partner_name", "avg_kwh", "avg_billing", "bill_qty")


def filter_kwh_range(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose average kWh per bill lies strictly between 6000 and 8000."""
    return exp.filter_open_range(_attributes(spark, root), "avg_kwh", 6000, 8000).select(
        "business_partner_no", "avg_kwh", "avg_billing")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The seven numeric segmentation attributes per customer row, missing values as 0."""
    return exp.feature_matrix(_attributes(spark, root))


# ---------------------------------------------------------------- graphs


def attribute_graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Customers, age groups and places as coloured graph vertices."""
    return graph.customer_vertices(read_conformed(spark, root, "business_partner"), AS_OF)


def attribute_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """Undirected customer-to-age-group and customer-to-place edges."""
    return graph.customer_edges(read_conformed(spark, root, "business_partner"), AS_OF)


def weighted_relations(spark: SparkSession, root: str) -> DataFrame:
    """Undirected weighted relation graph; a repeated pair keeps its last weight."""
    return graph.weighted_graph(read_table(spark, root, "relation_weights"), combine="last")


def weighted_relations_sum(spark: SparkSession, root: str) -> DataFrame:
    """Undirected weighted relation graph; a repeated pair adds its weights."""
    return graph.weighted_graph(read_table(spark, root, "relation_weights"), combine="sum")


def activity_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one activity type directly follows another in customers' histories."""
    return graph.activity_graph(act.customer_timeline(read_conformed_tables(spark, root)))


# ---------------------------------------------------------------- change capture


def apply_contract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current contract state after applying the captured changes."""
    return chg.apply_contract_changes(read_landing(spark, root, "contract"), read_table(spark, root, "contract_changes"))


def attributes_after_changes(spark: SparkSession, root: str) -> DataFrame:
    """The attribute table computed on the contract state after the captured changes."""
    state = chg.state_as_contract_table(apply_contract_changes(spark, root))
    t = read_conformed_tables(spark, root, ["business_partner", "supplier_switch", "billing", "payment"])
    return attr.customer_attributes(t["business_partner"], state, t["supplier_switch"], t["billing"], t["payment"])


# ---------------------------------------------------------------- old and new SQL dumps


def _legacy(spark: SparkSession, root: str, table: str) -> DataFrame:
    lines = read_table(spark, root, "legacy_dump").where(F.col("dump_table") == table)
    return dump.scan_insert_dump(lines, table)


def legacy_partners(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows loaded from the old SQL export."""
    return _legacy(spark, root, "business_partner")


def legacy_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract rows loaded from the old SQL export."""
    return _legacy(spark, root, "contract")


def legacy_switches(spark: SparkSession, root: str) -> DataFrame:
    """Switch rows loaded from the old SQL export, empty placeholders skipped."""
    return _legacy(spark, root, "switch")


def export_insert_dump(spark: SparkSession, root: str) -> DataFrame:
    """Writes the conformed contracts as INSERT statements and returns the lines written."""
    path = run_folder(spark, "insert-dump") + "/table_contract"
    dump.write_insert_dump(read_conformed(spark, root, "contract"), "table_contract", path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def attribute_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Exports the attribute table as CSV (lists as text), reads it back with
    its schema and parses the lists again."""
    from gridlake.sources.files import read_attribute_csv, write_attribute_csv

    path = run_folder(spark, "attribute-export") + "/customer_attributes"
    write_attribute_csv(_attributes(spark, root), path)
    return read_attribute_csv(spark, path)


# ---------------------------------------------------------------- segmentation



def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Four segments by average kWh and average bill (k-means, unscaled)."""
    labelled, _ = seg.segment_customers(_attributes(spark, root), seg.TWO_FEATURES, 4, "avg_kwh",
                                        keep=["business_partner_no"])
    return labelled.select("business_partner_no", "avg_kwh", "avg_billing", "segment")


def customer_segments_wide(spark: SparkSession, root: str) -> DataFrame:
    """Four segments on the seven numeric attributes (k-means, unscaled)."""
    labelled, _ = seg.segment_customers(_attributes(spark, root), seg.WIDE_FEATURES, 4, "avg_kwh",
                                        keep=["business_partner_no"])
    return labelled.select("business_partner_no", "segment")


def trial_segments_k5(spark: SparkSession, root: str) -> DataFrame:
    """Five segments on five numeric attributes (k-means, unscaled)."""
    labelled, _ = seg.segment_customers(_attributes(spark, root), seg.TRIAL_FEATURES, 5, "avg_kwh",
                                        keep=["business_partner_no"])
    return labelled.select("business_partner_no", "segment")


def yearly_usage_segments(spark: SparkSession, root: str) -> DataFrame:
    """Two segments by average yearly kWh and average yearly bill (k-means)."""
    yearly = attr.yearly_averages(read_conformed(spark, root, "billing")).select(
        "business_partner_no", "avg_kwh_year", "avg_billing_year")
    rows = _attributes(spark, root).select("business_partner_no").join(yearly, "business_partner_no", "left")
    labelled, _ = seg.segment_customers(rows, seg.YEARLY_FEATURES, 2, "avg_kwh_year", keep=["business_partner_no"])
    return labelled.select("business_partner_no", "avg_kwh_year", "avg_billing_year", "segment")


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and centre of each two-feature segment."""
    labelled, _ = seg.segment_customers(_attributes(spark, root), seg.TWO_FEATURES, 4, "avg_kwh",
                                        keep=["business_partner_no"])
    return seg.segment_profile(labelled, seg.TWO_FEATURES).select(
        "segment", "customers", "centre_avg_kwh", "centre_avg_billing")


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    """Total within-segment squared distance for k = 2..9 on the two-feature points."""
    return seg.elbow_curve(_attributes(spark, root), seg.TWO_FEATURES, range(2, 10))


def elbow_curve_wide(spark: SparkSession, root: str) -> DataFrame:
    """Total within-segment squared distance for k = 2..9 on the seven-feature points."""
    return seg.elbow_curve(_attributes(spark, root), seg.WIDE_FEATURES, range(2, 10))


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's centred attributes on the two main principal components."""
    from gridlake.plans.workspace import materialize

    points = materialize(seg.points_of(_attributes(spark, root), seg.WIDE_FEATURES, ["business_partner_no"]))
    return seg.project(points, seg.fit_pca(points, seg.WIDE_FEATURES), ["business_partner_no"])


def pca_centres(spark: SparkSession, root: str) -> DataFrame:
    """The seven-feature segment centres placed in the customers' PCA plane."""
    labelled, _ = seg.segment_customers(_attributes(spark, root), seg.WIDE_FEATURES, 4, "avg_kwh",
                                        keep=["business_partner_no"])
    pca = seg.fit_pca(labelled, seg.WIDE_FEATURES)
    means = labelled.groupBy("segment").agg(*[F.avg(c).alias(c) for c in seg.WIDE_FEATURES])
    return seg.project(means, pca, ["segment"])


def assign_nearest_centre(spark: SparkSession, root: str) -> DataFrame:
    """Each customer scored against fixed segment centres: nearest segment and distance."""
    return seg.assign_nearest_centre(_attributes(spark, root), seg.TWO_FEATURES, seg.SCORING_CENTRES,
                                     keep=["business_partner_no"])


def scatter_grid(spark: SparkSession, root: str) -> DataFrame:
    """Customer counts per cell of a 50 x 50 grid over average kWh and average bill."""
    points = seg.points_of(_attributes(spark, root), seg.TWO_FEATURES)
    return seg.scatter_grid(points, "avg_kwh", "avg_billing", bins=50)


def segment_scatter_grid(spark: SparkSession, root: str) -> DataFrame:
    """The scatter grid counted per customer segment."""
    return seg.scatter_grid(customer_segments(spark, root), "avg_kwh", "avg_billing", bins=50, label="segment")


# ---------------------------------------------------------------- generation

SEED = 7
# Customers generated by the partner generator.
GENERATED_PARTNERS = 10_000


def generate_partners(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable set of ``GENERATED_PARTNERS`` synthetic customers following the profiles."""
    return gen.generate_partners(spark, read_table(spark, root, "customer_profiles"), GENERATED_PARTNERS, AS_OF, SEED)


def generate_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic contracts for the landed customers, following their profiles."""
    return gen.generate_contracts(read_conformed(spark, root, "business_partner"),
                                  read_table(spark, root, "customer_profiles"), AS_OF, SEED)


def derive_switches(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic supplier switches drawn per landed contract by profile probability."""
    return gen.derive_switches(read_conformed(spark, root, "contract"), read_conformed(spark, root, "business_partner"),
                               read_table(spark, root, "customer_profiles"), AS_OF, SEED)


def derive_payments(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic full payments of the landed bills that are old enough to be paid."""
    return gen.derive_payments(read_conformed(spark, root, "billing"), read_conformed(spark, root, "business_partner"),
                               read_table(spark, root, "customer_profiles"), AS_OF, SEED)


def generate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generates as many customers as the landed partner table has rows,
    writes the six tables as Parquet and returns one row per table written."""
    n = read_table(spark, root, "business_partner").count()
    folder = run_folder(spark, "generated")

    def save(name: str, rows: DataFrame) -> DataFrame:
        write_parquet_overwrite(rows, f"{folder}/{name}")
        return scan_parquet(spark, f"{folder}/{name}")

    tables = gen.generate_dataset(spark, read_table(spark, root, "customer_profiles"), n, AS_OF, SEED, save)
    return spark.createDataFrame([(name, rows.count(), len(rows.columns)) for name, rows in tables.items()],
                                 "table_name string, rows bigint, columns int")


# ---------------------------------------------------------------- lake


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from gridlake.schemas import OPERATIONAL_TABLES

    return {n: read_landing(spark, root, n) for n in OPERATIONAL_TABLES}


def snapshot_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """Full load of the six tables into landing CSV folders; returns the landed rows as text."""
    folders = lake.snapshot_to_landing(spark, _sources(spark, root), run_folder(spark, "landing"))
    return lake.landing_text(spark, folders)


def landing_to_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Converts the landed tables (read with explicit schemas) into trusted
    Parquet tables; returns one profile row per table.  Tables and progress
    belong to the landing folder, so a rerun converts only files added since."""
    from gridlake.schemas import OPERATIONAL_TABLES

    folder = lasting_folder(spark, "trusted", root)
    sources = {n: stream_source(spark, root, n) for n in OPERATIONAL_TABLES}
    folders, globs = ({n: source[i] for n, source in sources.items()} for i in (0, 1))
    return lake.landing_to_trusted(spark, folders, f"{folder}/trusted", f"{folder}/_checkpoints", fmt="parquet",
                                   file_globs=globs)


def build_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lands, conforms and refines the six tables in a new lake folder."""
    return lake.build_lake(spark, _sources(spark, root), run_folder(spark, "lake"))


def register_zone_tables(spark: SparkSession, root: str) -> DataFrame:
    """Lands the six tables, then registers every landing folder in the
    landing zone with its inferred schema."""
    landing = run_folder(spark, "landing")
    lake.snapshot_to_landing(spark, _sources(spark, root), landing, register=False)
    return lake.register_zone(spark, landing, zone="landing", fmt="csv")


def daily_activity_index(spark: SparkSession, root: str) -> DataFrame:
    """Exports the activity log as one JSON-lines folder per activity day and reads the documents back."""
    from gridlake.sources.files import read_daily_index, write_daily_index

    path = run_folder(spark, "daily-index")
    write_daily_index(act.customer_activities(read_conformed_tables(spark, root)), path)
    return read_daily_index(spark, path)


def activities_by_day_folders(spark: SparkSession, root: str) -> DataFrame:
    """Writes the activity log into year/month/day folders and reads the tree back."""
    from gridlake.sources.files import write_parquet_by_day

    path = run_folder(spark, "activities-by-day")
    write_parquet_by_day(act.customer_activities(read_conformed_tables(spark, root)), path)
    return scan_parquet(spark, path).select(*act.ACTIVITY_COLUMNS)


# ---------------------------------------------------------------- streams


def stream_conform_billing(spark: SparkSession, root: str) -> DataFrame:
    """Converts the landed bills into the trusted bill table as a stream run
    to completion; returns the trusted table read back."""
    from gridlake.streaming.conform import stream_conform

    folder = run_folder(spark, "stream-conform")
    target = f"{folder}/trusted_table_billing"
    source, glob = stream_source(spark, root, "billing")
    stream_conform(spark, "billing", source, target, f"{folder}/_checkpoint", fmt="parquet", file_glob=glob)
    return spark.read.parquet(target)


def stream_changes_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """Lands the contract table, then streams the captured changes after it;
    returns the landing folder read back."""
    from gridlake.streaming.changes import read_landed_changes
    from gridlake.streaming.changes import stream_changes_to_landing as run

    folder = run_folder(spark, "stream-changes")
    landing = f"{folder}/table_contract"
    source, glob = stream_source(spark, root, "contract_changes")
    run(spark, read_landing(spark, root, "contract"), source, landing, f"{folder}/_checkpoint", file_glob=glob)
    return read_landed_changes(spark, landing)


def stream_apply_contract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Maintains the current contract state while the captured changes stream
    in; returns the latest stored state."""
    from gridlake.streaming.changes import read_current_state, stream_apply_changes

    folder = run_folder(spark, "stream-state")
    source, glob = stream_source(spark, root, "contract_changes")
    stream_apply_changes(spark, read_landing(spark, root, "contract"), source, f"{folder}/state",
                         f"{folder}/_checkpoint", file_glob=glob)
    return read_current_state(spark, f"{folder}/state")


def _stream_of(spark: SparkSession, root: str, name: str):
    from gridlake.streaming.attributes import Source

    return Source(*stream_source(spark, root, name))


def stream_customer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Keeps the attribute table current while contract changes, bills and
    payments stream in; returns the stored table."""
    from gridlake.streaming import attributes as stream

    folder = run_folder(spark, "stream-attributes")
    t = read_conformed_tables(spark, root, ["business_partner", "supplier_switch"])
    stream.stream_customer_attributes(spark, t["business_partner"], read_landing(spark, root, "contract"), t["supplier_switch"],
                                      *(_stream_of(spark, root, n) for n in ("contract_changes", "billing", "payment")), folder)
    return stream.read_customer_attributes(spark, folder)


def stream_overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Raises and withdraws alerts for unpaid bills while bills and payments
    stream in; returns the alerts that stand."""
    from gridlake.streaming import alerts as stream

    folder = run_folder(spark, "overdue-alerts")
    stream.stream_overdue_alerts(spark, _stream_of(spark, root, "billing"), _stream_of(spark, root, "payment"), folder, AS_OF)
    return stream.read_overdue_alerts(spark, folder)


# ---------------------------------------------------------------- settlement, contract versions, retention


def allocate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Which payment or credit note paid which bill, oldest first, and what is open."""
    folder = run_folder(spark, "settlement")

    def save(name: str, rows: DataFrame) -> DataFrame:
        write_parquet_overwrite(rows, f"{folder}/{name}")
        return scan_parquet(spark, f"{folder}/{name}")

    return settlement.allocate_payments(read_landing(spark, root, "billing"), read_landing(spark, root, "payment"), save)


def bill_by_contract_version(spark: SparkSession, root: str) -> DataFrame:
    """Bills every meter reading under the contract terms valid on its day."""
    t = read_conformed_tables(spark, root, ["consumption_monthly", "business_partner"])
    return versions.bill_by_contract_version(t["consumption_monthly"], read_landing(spark, root, "contract"),
                                             read_table(spark, root, "contract_changes"), t["business_partner"],
                                             read_table(spark, root, "customer_profiles"))


def time_to_switch_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of contracts not yet switched after each length of time, per profile."""
    t = read_conformed_tables(spark, root, ["contract", "business_partner", "supplier_switch"])
    return survival.time_to_switch(t["contract"], t["business_partner"], t["supplier_switch"], read_table(spark, root, "customer_profiles"), AS_OF)


ACTIVE_LENGTHS = [7, 30, 90]


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Stores one sketch of active customers per day, then counts the last 7,
    30 and 90 days before every day of 2015 to 2024 from the stored sketches."""
    path = run_folder(spark, "active-customers") + "/daily"
    write_parquet_overwrite(active.daily_sketches(customer_timeline(spark, root)), path)
    return active.active_customers(spark.read.parquet(path), "2015-01-01", f"{LAST_FULL_YEAR}-12-31", ACTIVE_LENGTHS)


MODEL_CUTOFF = "2024-01-01"


def switch_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each contract running on the cutoff switches supplier within a year."""
    t = read_conformed_tables(spark, root, ["contract", "business_partner", "supplier_switch", "consumption_monthly"])
    return churn.switch_risk(t["contract"], t["business_partner"], t["supplier_switch"], t["consumption_monthly"], MODEL_CUTOFF)


def forecast_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Expected kWh of every running contract for each month of the year from the cutoff on."""
    read = _distinct_rows(spark, root, "consumption_monthly").where("co_consumption_date is not null").select(
        F.col("co_contract_no").alias("contract_no"), F.col("co_consumption_date").alias("date"), F.col("co_kwh_month").alias("kwh"))
    return readings.forecast_readings(read, read_conformed(spark, root, "contract"), MODEL_CUTOFF)


def customer_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of closely linked customers, places and age groups."""
    return communities.customer_communities(read_conformed(spark, root, "business_partner"), AS_OF)
