"""Ready-to-run jobs over a folder of landed tables.

Each job takes a session and the folder holding ``crash_records.parquet``
(and, where needed, ``record_revisions.parquet`` / ``export_files.parquet``)
and returns a DataFrame. Reports run on the written model: the first job
builds and validates it below the shared folder, later jobs reuse it. The
parameters are the dashboard's defaults.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import geo, reports, safety
from roadlens.operators.clean import clean_staging, filter_age, vanished_accidents
from roadlens.operators import model as tables
from roadlens.operators.quality import check_constraints, find_orphans
from roadlens.plans.build import build_model, load_or_build
from roadlens.plans.store import Model
from roadlens.schema import TABLE_NAMES
from roadlens.session import new_path, remove_own_path, source_key, work_path
from roadlens.sources.landed import EXPORT_FILES_TABLE, LANDED_TABLE, read_landed, read_table, table_path

STATE = "MG"
HIGHWAY = "116"
AFTER = _dt.date(2024, 6, 30)
SEVERITY = "Fatal"
PHYSICAL_STATE = "Óbito"
WEATHER = "Chuva"
HOTSPOT_LIMIT = 1000
# The first loads of the year's lines ended at these times.
LOADS_END = [_dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc), _dt.datetime(2025, 4, 1, tzinfo=_dt.timezone.utc)]
NATIONWIDE_HEX_RADIUS_M = 10_000.0


def root_of(spark: SparkSession, kind: str, folder: str, table: str = LANDED_TABLE) -> str:
    """Where results of a landed table are kept; the same when files are added to it."""
    return work_path(spark, kind, source_key(table_path(folder, table)))


def model(spark: SparkSession, folder: str) -> Model:
    return load_or_build(spark, read_landed(spark, folder), root_of(spark, "models", folder))


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return clean_staging(read_landed(spark, folder))


# --- load -----------------------------------------------------------------

def build_model_job(spark, folder):
    """Build (or reuse) the validated model; one row per table with its row count."""
    return build_model(spark, read_landed(spark, folder), root_of(spark, "models", folder))


def clean_staging_job(spark, folder):
    """Typed, cleaned staging lines; lines without person, vehicle or role dropped."""
    return staging(spark, folder)


def filter_age_job(spark, folder):
    """Staging lines with a known age of at most 116 (the opt-in age rule)."""
    return filter_age(staging(spark, folder))


def vanished_accidents_job(spark, folder):
    """Accidents that vanish in cleaning, with their raw and pedestrian line counts."""
    return vanished_accidents(read_landed(spark, folder))


def _finished_or_lazy(spark, folder, builder):
    """A model table: read from a finished build of this input, else built lazily.

    Lazily built tables are unvalidated, so a key conflict shows as rows
    rather than failing the job.
    """
    from roadlens.plans.build import fingerprint_of
    from roadlens.plans.store import ModelStore

    raw = read_landed(spark, folder)
    store = ModelStore(spark, root_of(spark, "models", folder))
    version = store.latest(fingerprint_of(spark, raw))
    name = {v: k for k, v in tables.BUILDERS.items()}[builder]
    if version is not None:
        return store.load(version)[name]
    return builder(clean_staging(raw))


def dim_cause_job(spark, folder):
    """Causa: distinct causes with stable ids."""
    return _finished_or_lazy(spark, folder, tables.dim_cause)


def dim_vehicle_job(spark, folder):
    """Veiculo: one row per vehicle attribute set."""
    return _finished_or_lazy(spark, folder, tables.dim_vehicle)


def dim_person_job(spark, folder):
    """Vitima: one row per person and sex."""
    return _finished_or_lazy(spark, folder, tables.dim_person)


def dim_weather_job(spark, folder):
    """Condicao_climatica: distinct (day phase, weather)."""
    return _finished_or_lazy(spark, folder, tables.dim_weather)


def dim_station_job(spark, folder):
    """Delegacia: one row per police station."""
    return _finished_or_lazy(spark, folder, tables.dim_station)


def dim_municipality_job(spark, folder):
    """Municipio: distinct (name, state)."""
    return _finished_or_lazy(spark, folder, tables.dim_municipality)


def dim_segment_job(spark, folder):
    """Trecho: distinct road segments."""
    return _finished_or_lazy(spark, folder, tables.dim_segment)


def bridge_segment_layout_job(spark, folder):
    """Tracado_via: layouts per segment."""
    return _finished_or_lazy(spark, folder, tables.bridge_segment_layout)


def fact_accident_job(spark, folder):
    """Acidente: one row per accident."""
    return _finished_or_lazy(spark, folder, tables.fact_accident)


def bridge_accident_vehicle_job(spark, folder):
    """Envolveu_veiculo: vehicle-accident pairs."""
    return _finished_or_lazy(spark, folder, tables.bridge_accident_vehicle)


def bridge_accident_person_job(spark, folder):
    """Envolveu_vitima: person-accident rows."""
    return _finished_or_lazy(spark, folder, tables.bridge_accident_person)


def bridge_accident_cause_job(spark, folder):
    """Tem_causa: accident causes with the main flag."""
    return _finished_or_lazy(spark, folder, tables.bridge_accident_cause)


def _checked(spark, folder, check):
    """A small report on the unvalidated tables, whose lines are cleaned once for all of them."""
    path = new_path(spark, work_path(spark, "checks", uuid.uuid4().hex))
    try:
        staging(spark, folder).write.parquet(path)
        report = check(tables.build_tables(spark.read.parquet(path)))
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        remove_own_path(spark, path)


def check_constraints_job(spark, folder):
    """Key and NOT NULL checks: those a finished build passed, else computed afresh."""
    from roadlens.plans.build import fingerprint_of
    from roadlens.plans.store import ModelStore

    raw = read_landed(spark, folder)
    store = ModelStore(spark, root_of(spark, "models", folder))
    version = store.latest(fingerprint_of(spark, raw))
    stored = store.checks(version) if version is not None else None
    if stored is not None:
        return stored
    return _checked(spark, folder, check_constraints)


def find_orphans_job(spark, folder):
    """Orphan counts: of the finished build if there is one, else of the unvalidated tables."""
    from roadlens.plans.build import fingerprint_of
    from roadlens.plans.store import ModelStore

    raw = read_landed(spark, folder)
    store = ModelStore(spark, root_of(spark, "models", folder))
    version = store.latest(fingerprint_of(spark, raw))
    if version is not None:
        return find_orphans(store.load(version).tables)
    return _checked(spark, folder, find_orphans)


# --- reports --------------------------------------------------------------

def vehicles_by_type_job(spark, folder):
    """Vehicles per type except the catch-all type, most first."""
    return reports.vehicles_by_type(model(spark, folder))


def municipalities_in_state_job(spark, folder):
    """The default state's municipalities by name."""
    return reports.municipalities_in_state(model(spark, folder), STATE)


def accidents_by_weather_job(spark, folder):
    """Accidents per weather description, most first."""
    return reports.accidents_by_weather(model(spark, folder))


def top_highway_km_job(spark, folder):
    """The default highway's ten whole kilometres with most accidents."""
    return reports.top_highway_km(model(spark, folder), HIGHWAY, 10)


def top_km_all_highways_job(spark, folder):
    """Every highway's ten worst whole kilometres, ranked."""
    return reports.top_km_all_highways(model(spark, folder), 10)


def top_stations_after_job(spark, folder):
    """The ten police stations with most accidents after the default date."""
    return reports.top_stations_after(model(spark, folder), AFTER, 10)


def condition_probability_job(spark, folder):
    """Weather, day phase and layout shares of all accidents for fatal accidents."""
    return reports.condition_probability(model(spark, folder), SEVERITY)


def condition_probability_all_job(spark, folder):
    """The condition shares for every severity."""
    return reports.condition_probability(model(spark, folder), None)


def top_times_by_outcome_job(spark, folder):
    """Times and day phases with most people killed."""
    return reports.top_times_by_outcome(model(spark, folder), PHYSICAL_STATE, 10)


def top_times_all_outcomes_job(spark, folder):
    """The busiest times for every recorded physical state, ranked."""
    return reports.top_times_all_outcomes(model(spark, folder), 10)


def top_makes_in_weather_job(spark, folder):
    """Makes with most vehicle-accident pairs in rain."""
    return reports.top_makes_in_weather(model(spark, folder), WEATHER, 6)


def top_makes_all_weathers_job(spark, folder):
    """The most involved makes under every weather, ranked."""
    return reports.top_makes_all_weathers(model(spark, folder), 6)


def top_cause_per_state_job(spark, folder):
    """Each state's most frequent accident cause."""
    return reports.top_cause_per_state(model(spark, folder))


def deadliest_highways_job(spark, folder):
    """The ten highways with most deaths."""
    return reports.deadliest_highways(model(spark, folder), 10)


def distinct_states_job(spark, folder):
    """States that have municipalities (state picker)."""
    return reports.distinct_states(model(spark, folder))


def distinct_highways_job(spark, folder):
    """Highways of the segment table (highway picker)."""
    return reports.distinct_highways(model(spark, folder))


def distinct_classifications_job(spark, folder):
    """Severities present (severity picker)."""
    return reports.distinct_classifications(model(spark, folder))


def distinct_physical_states_job(spark, folder):
    """Physical states recorded for people (outcome picker)."""
    return reports.distinct_physical_states(model(spark, folder))


# --- maps -----------------------------------------------------------------

def state_hotspots_job(spark, folder):
    """The default state's 1,000 busiest coordinates."""
    return geo.state_hotspots(model(spark, folder), STATE, HOTSPOT_LIMIT)


def hotspots_all_states_job(spark, folder):
    """Every state's 1,000 busiest coordinates, ranked."""
    return geo.hotspots_all_states(model(spark, folder), HOTSPOT_LIMIT)


def deadly_highway_points_job(spark, folder):
    """All accidents per coordinate on the ten deadliest highways."""
    return geo.deadly_highway_points(model(spark, folder), 10)


def map_center_job(spark, folder):
    """Centre of the state map: medians over its five busiest points."""
    return geo.map_center(geo.state_hotspots(model(spark, folder), STATE, HOTSPOT_LIMIT))


def deadly_map_center_job(spark, folder):
    """Centre of the deadly-highways map."""
    return geo.map_center(geo.deadly_highway_points(model(spark, folder), 10))


def hex_density_job(spark, folder):
    """Nationwide 10 km hexagon layer of accident positions."""
    return geo.hex_density(geo.accident_points(model(spark, folder)), NATIONWIDE_HEX_RADIUS_M)


def state_hex_map_job(spark, folder):
    """The state map's 100 m hexagon layer."""
    return geo.state_hex_map(model(spark, folder), STATE, HOTSPOT_LIMIT)


def all_state_hex_maps_job(spark, folder):
    """The 100 m hexagon layer of every state."""
    return geo.all_state_hex_maps(model(spark, folder), HOTSPOT_LIMIT)


def deadly_hex_map_job(spark, folder):
    """The deadly-highways map's 10 km hexagon layer."""
    return geo.deadly_hex_map(model(spark, folder), 10)


def accident_coordinates_job(spark, folder):
    """Every accident's position."""
    return geo.accident_coordinates(model(spark, folder))


# --- inspection and SQL ---------------------------------------------------

def list_tables_job(spark, folder):
    """Model tables registered for SQL."""
    from roadlens.operators.profile import list_tables
    return list_tables(spark, model(spark, folder))


def table_shape_job(spark, folder):
    """Rows and columns of each model table."""
    from roadlens.operators.profile import table_shape
    return table_shape(spark, model(spark, folder))


def table_columns_job(spark, folder):
    """Column names of each model table, in order."""
    from roadlens.operators.profile import table_columns
    return table_columns(spark, model(spark, folder))


def table_profile_job(spark, folder):
    """Per-column profile with exact distinct counts."""
    from roadlens.operators.profile import table_profile
    return table_profile(model(spark, folder))


def approx_table_profile_job(spark, folder):
    """Per-column profile with sketch-estimated distinct counts."""
    from roadlens.operators.profile import table_profile
    return table_profile(model(spark, folder), approx=True)


def approx_state_points_job(spark, folder):
    """Per state: accidents and estimated distinct positions."""
    from roadlens.operators.profile import approx_state_points
    return approx_state_points(model(spark, folder))


def approx_age_quartiles_job(spark, folder):
    """Approximate age quartiles per physical state."""
    from roadlens.operators.profile import approx_age_quartiles
    return approx_age_quartiles(model(spark, folder))


def run_sql_job(spark, folder):
    """Example ad-hoc query with bound parameters: monthly accidents and deaths."""
    from roadlens.plans.sql import MONTHLY_SEVERITY_SQL, run_sql
    return run_sql(spark, model(spark, folder), MONTHLY_SEVERITY_SQL,
                   death=PHYSICAL_STATE, since=_dt.date(2024, 1, 1))


# --- raw export files -----------------------------------------------------

def _export_files(spark, folder):
    from roadlens.sources.landed import read_export_files
    return read_export_files(spark, folder)


def csv_scan_job(spark, folder):
    """Records of the plain export CSV files, strictly parsed."""
    from roadlens.sources.exports import csv_scan
    return csv_scan(_export_files(spark, folder))


def zip_csv_scan_job(spark, folder):
    """Records of the CSV members of zipped exports, strictly parsed."""
    from roadlens.sources.exports import zip_csv_scan
    return zip_csv_scan(_export_files(spark, folder))


def normalize_headers_job(spark, folder):
    """Each export file's header fields with their column names."""
    from roadlens.sources.exports import normalize_headers
    return normalize_headers(_export_files(spark, folder))


def ingest_exports_job(spark, folder):
    """Land export files not landed before, quarantining unreadable ones; all landed records."""
    from roadlens.plans.ingest import ingest_exports
    files = _export_files(spark, folder)
    return ingest_exports(spark, files, root_of(spark, "raw", folder, EXPORT_FILES_TABLE))


def build_model_from_archives_job(spark, folder):
    """Build (or reuse) the model straight from the export files."""
    from roadlens.plans.build import build_model_from_archives
    return build_model_from_archives(spark, _export_files(spark, folder),
                                     root_of(spark, "models", folder, EXPORT_FILES_TABLE))


# --- revisions, publishing, monitoring --------------------------------------

def _revisions(spark, folder):
    from roadlens.sources.landed import read_revisions
    return read_revisions(spark, folder)


def apply_revisions_job(spark, folder):
    """Upsert republished accidents into the landed rows, written as a new version."""
    from roadlens.plans.landing import upsert_revisions
    landed = read_landed(spark, folder)
    return upsert_revisions(spark, landed, _revisions(spark, folder),
                            root_of(spark, "landed", folder))


def refresh_model_with_revisions_job(spark, folder):
    """Refresh the written model with republished accidents; row counts."""
    from roadlens.plans.refresh import refresh_model_with_revisions
    return refresh_model_with_revisions(spark, read_landed(spark, folder), _revisions(spark, folder),
                                        root_of(spark, "models", folder))


def extend_model_job(spark, folder):
    """The model of the lines landed in 2024, with two later loads added; row counts after each."""
    from roadlens.plans.build import fingerprint_of
    from roadlens.plans.extend import extend_model
    landed = read_landed(spark, folder)
    root = f"{root_of(spark, 'extended', folder)}/{fingerprint_of(spark, landed)}"
    since, rows = None, []
    for number, until in enumerate([*LOADS_END, None], 1):
        lines = landed if since is None else landed.where(F.col("received_at") >= F.lit(since))
        lines = lines if until is None else lines.where(F.col("received_at") < F.lit(until))
        counts = extend_model(spark, lines, root, f"load {number}").counts
        rows += [(number, name, counts[name]) for name in TABLE_NAMES]
        since = until
    return spark.createDataFrame(rows, "load int, table_name string, row_count bigint")


def retire_superseded_versions_job(spark, folder):
    """Landed rows and model in three versions, of which the newest two are kept; their row counts."""
    from roadlens.plans.build import fingerprint_of
    from roadlens.plans.versions import store_versions
    landed, revisions = read_landed(spark, folder), _revisions(spark, folder)
    root = f"{root_of(spark, 'versions', folder)}/{fingerprint_of(spark, landed, revisions)}"
    return store_versions(spark, landed, revisions, [LOADS_END[1], None], model(spark, folder), root)


def publish_reports_job(spark, folder):
    """Write every dashboard result set to its own folder; row counts."""
    from roadlens.plans.publish import publish_reports
    landed = read_landed(spark, folder)
    return publish_reports(spark, landed, root_of(spark, "published", folder), uf=STATE, br=HIGHWAY,
                           after=AFTER, classification=SEVERITY, physical_state=PHYSICAL_STATE,
                           weather=WEATHER, limit=HOTSPOT_LIMIT, model_root=root_of(spark, "models", folder))


def late_arrivals_job(spark, folder):
    """Per landing batch: lines, distinct lines, late lines and arrival span."""
    from roadlens.operators.monitoring import late_arrivals
    return late_arrivals(read_landed(spark, folder))


# --- streams ----------------------------------------------------------------

def _stream_root(spark, folder, name):
    return work_path(spark, "streams", name, source_key(folder.rstrip("/")))


def _lines(spark, folder):
    from roadlens.streaming.sources import table_stream
    return table_stream(spark, folder, "crash_records")


def stream_landing_job(spark, folder):
    """Streamed landing of cleaned lines, each (file, line) once."""
    from roadlens.streaming.jobs import stream_landing
    return stream_landing(spark, _lines(spark, folder), _stream_root(spark, folder, "landing"))


def stream_weather_counts_job(spark, folder):
    """Accidents per weather kept current from the line stream."""
    from roadlens.streaming.jobs import stream_weather_counts
    return stream_weather_counts(spark, _lines(spark, folder),
                                 _stream_root(spark, folder, "weather_counts"))


def stream_deaths_by_highway_job(spark, folder):
    """Deaths per highway kept current from the line stream."""
    from roadlens.streaming.jobs import stream_deaths_by_highway
    return stream_deaths_by_highway(spark, _lines(spark, folder),
                                    _stream_root(spark, folder, "deaths_by_highway"))


def stream_dedup_lines_job(spark, folder):
    """Distinct export lines at their first arrival, from the line stream."""
    from roadlens.streaming.jobs import stream_dedup_lines
    return stream_dedup_lines(spark, _lines(spark, folder), _stream_root(spark, folder, "dedup_lines"))


def daily_accidents_stream_job(spark, folder):
    """Accidents and people per day from the line stream; late lines set aside."""
    from roadlens.streaming.jobs import daily_accidents_stream
    return daily_accidents_stream(spark, _lines(spark, folder),
                                  _stream_root(spark, folder, "daily_accidents"))


def stream_revisions_upsert_job(spark, folder):
    """Landed lines with streamed revisions applied, newest revision winning."""
    from roadlens.plans.build import fingerprint_of
    from roadlens.streaming.jobs import stream_revisions_upsert
    from roadlens.streaming.sources import table_stream
    landed = read_landed(spark, folder)
    root = _stream_root(spark, folder, "revisions_upsert")
    return stream_revisions_upsert(spark, landed, table_stream(spark, folder, "record_revisions"),
                                   f"{root}/{fingerprint_of(spark, landed)}")


# --- learned scores ---------------------------------------------------------

def fatal_accident_model_job(spark, folder):
    """Held-out chance that an accident is fatal; the model is saved."""
    from roadlens.operators.learn import fatal_accident_model
    scored, _ = fatal_accident_model(spark, model(spark, folder), read_landed(spark, folder),
                                     _stream_root(spark, folder, "fatal_accident_model"))
    return scored


def death_risk_model_job(spark, folder):
    """Held-out chance that a person dies; the model is saved."""
    from roadlens.operators.learn import death_risk_model
    scored, _ = death_risk_model(spark, model(spark, folder), staging(spark, folder),
                                 read_landed(spark, folder),
                                 _stream_root(spark, folder, "death_risk_model"))
    return scored


def hotspot_kmeans_job(spark, folder):
    """Twenty centroid regions of accident positions."""
    return geo.hotspot_kmeans(model(spark, folder), k=20)


def hotspot_clusters_job(spark, folder):
    """Accidents in chains within 200 m, clusters of five or more."""
    from roadlens.operators.clusters import hotspot_clusters
    return hotspot_clusters(spark, model(spark, folder))


def accidents_by_weekday_hour_job(spark, folder):
    """Accidents and fatal accidents per weekday and hour."""
    return reports.accidents_by_weekday_hour(model(spark, folder))


def deaths_by_vehicle_type_job(spark, folder):
    """People who died per vehicle type of their own line."""
    return reports.deaths_by_vehicle_type(staging(spark, folder))


# --- road safety ------------------------------------------------------------

def severity_by_road_layout_job(spark, folder):
    """Share of fatal accidents for each road layout and carriageway type."""
    return safety.severity_by_road_layout(model(spark, folder))


def pedestrian_deaths_by_highway_job(spark, folder):
    """Pedestrians killed per highway and 10 km band."""
    return safety.pedestrian_deaths_by_highway(read_landed(spark, folder))


def accident_rate_by_highway_job(spark, folder):
    """Accidents per million vehicle-kilometres, the fair ranking of highways."""
    return safety.accident_rate_by_highway(model(spark, folder), read_table(spark, folder, "traffic_volumes"))


def secondary_accidents_job(spark, folder):
    """Accidents within two hours and five kilometres after another."""
    return safety.secondary_accidents(model(spark, folder))


def unify_municipalities_job(spark, folder):
    """Each stored municipality with the common name and accidents of its town."""
    return safety.unify_municipalities(model(spark, folder))


def accident_history_job(spark, folder):
    """Every published version of each accident and what it corrected."""
    return safety.accident_history(read_landed(spark, folder), _revisions(spark, folder))


def fatal_condition_sets_job(spark, folder):
    """Every combination of conditions of at least 1% of all accidents, and how deadly it is."""
    from roadlens.operators.patterns import fatal_condition_sets
    return fatal_condition_sets(model(spark, folder))


def worst_stretches_job(spark, folder):
    """Each highway's stretch whose accidents most exceed twice what its traffic lets expect."""
    from roadlens.operators.stretches import worst_stretches
    return worst_stretches(read_landed(spark, folder), read_table(spark, folder, "traffic_volumes"))


def level_changes_job(spark, folder):
    """Each highway's months in runs of a steady share of all accidents."""
    from roadlens.operators.stretches import level_changes
    return level_changes(model(spark, folder))


def fill_missing_positions_job(spark, folder):
    """A position for accidents without one, from their highway and kilometre."""
    from roadlens.operators.positions import fill_missing_positions
    return fill_missing_positions(read_landed(spark, folder))


def rescue_sites_job(spark, folder):
    """Fifty places for rescue teams that reach the most accidents within 30 km."""
    from roadlens.operators.sites import rescue_sites
    return rescue_sites(spark, model(spark, folder))


def batch_drift_job(spark, folder):
    """Missing, new and shifted values of every landing batch and column."""
    from roadlens.operators.drift import batch_drift
    return batch_drift(read_landed(spark, folder))


def figures_as_known_job(spark, folder):
    """Each month's accidents and deaths as every monthly report knew them."""
    from roadlens.operators.known import figures_as_known
    return figures_as_known(read_landed(spark, folder), _revisions(spark, folder))


def death_risk_factors_job(spark, folder):
    """How much each circumstance raises a person's odds of dying."""
    from roadlens.operators.factors import death_risk_factors
    return death_risk_factors(read_landed(spark, folder))
