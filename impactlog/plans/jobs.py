"""One function per analysis, each taking a session and the folder of landed tables.

Every function reads ``log_files`` / ``log_lines`` (and ``pair_watch`` where
asked) from ``data_dir``, a folder or ``LogTables`` made of text logs, and returns
a DataFrame; nothing is collected.
Functions that must persist a table write it below the shared checkpoint
folder (``spark.checkpoint.dir``), in a fresh folder per run, and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlog.functions.parse import EVENT_FIELDS
from impactlog.functions.geometry import KINEMATIC_FIELDS
from impactlog.operators import approx, gaps as G, graph, kinematics, pairs as P, particles as Q, places, quality, timeline
from impactlog.operators.events import core_events, overlap_flags as _overlap_flags, particle_hits, valid_events
from impactlog.operators.numbering import number_lines
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK
from impactlog.operators.spread import disturbance_spread as _spread
from impactlog.operators.watch import normalize_pair_watch as _normalize
from impactlog.operators.watch import pair_gap_series_by_request as _watch_series
from impactlog.operators.watch import pair_watch_gaps as _watch_gaps
from impactlog.operators.watch import pair_watch_summary as _watch_summary
from impactlog.plans.inputs import events, tables, valid
from impactlog.session import fresh_folder
from impactlog.sources import deliveries as D
from impactlog.sources.written import materialise

# Default ordered pair of the single-pair views: the busiest pair of a typical run.
DEFAULT_PAIR = (2.0, 7.0)
RPT = DEFAULT_ROWS_PER_TASK


# --- deliveries and lines -------------------------------------------------------------

def current_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return D.current_deliveries(t.log_files).select(
        "path", "file_id", "opened_at", "landed_at", "n_deliveries"
    )


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return D.scan_log_lines(t.log_files, t.log_lines)


def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return D.file_headers(t.log_files, t.log_lines)


def parse_core_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return core_events(D.event_lines(t.log_files, t.log_lines))


def detect_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality.detect_layout(D.event_lines(t.log_files, t.log_lines))


def loader_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.loader_duplicate_rows(tables(spark, data_dir).log_lines)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality.redelivery_changes(t.log_files, t.log_lines)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_deliveries(tables(spark, data_dir).log_files)


def rank_segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rank_segment_coverage(tables(spark, data_dir).log_files)


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality.manifest_reconciliation(t.log_files, t.log_lines)


def repeated_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality.repeated_event_lines(D.current_lines(t.log_files, t.log_lines))


def out_of_order_events(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return quality.out_of_order_events(valid(tables(spark, data_dir)), rows_per_task)


def radius_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality.radius_conflicts(valid_events(events(t, ["p1", "p2", "time", "p1r", "p2r"])))


def _file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return quality.file_stats(events(t, ["p1", "p2", "time"]), D.current_deliveries(t.log_files))


def events_by_rank_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _file_stats(spark, data_dir).select(
        "path", "rank", "segment", "n_lines", "n_valid", "min_time", "max_time"
    )


def events_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.events_by_producer(_file_stats(spark, data_dir))


def recover_damaged_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the recovered events (Parquet) and returns them read back."""
    t, out = tables(spark, data_dir), out or fresh_folder(spark, "recovered")
    quality.recover_damaged_lines(D.event_lines(t.log_files, t.log_lines)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def bad_line_quarantine_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable event lines with a reason, not persisted."""
    return quality.bad_lines(events(tables(spark, data_dir), ["p1", "p2", "time"], with_line=True))


def bad_line_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes ``out/quarantine`` and, with the valid lines, ``out/events``; returns the quarantine read back."""
    out = out or fresh_folder(spark, "quarantine")
    parsed = events(tables(spark, data_dir), ["p1", "p2", "time"], with_line=True)
    quality.bad_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    valid = valid_events(parsed).select("path", "line_no", "p1", "p2", "time")
    valid.write.mode("errorifexists").parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/quarantine")


# --- typed events ---------------------------------------------------------------------

def overlap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _overlap_flags(events(tables(spark, data_dir)))


def pair_events(spark: SparkSession, data_dir: str, a: float = DEFAULT_PAIR[0], b: float = DEFAULT_PAIR[1]) -> DataFrame:
    t = tables(spark, data_dir)
    return P.filter_pair(core_events(D.event_lines(t.log_files, t.log_lines)), a, b)


# --- pairs ----------------------------------------------------------------------------

def pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_summary(valid(tables(spark, data_dir)))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_counts(valid(tables(spark, data_dir)))


def pair_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_span(valid(tables(spark, data_dir)))


def pair_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_first_event(valid(tables(spark, data_dir)))


def pair_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_last_event(valid(tables(spark, data_dir)))


def events_after_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.events_after_first(valid(tables(spark, data_dir)))


def events_before_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.events_before_last(valid(tables(spark, data_dir)))


def pair_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_reversals(valid(tables(spark, data_dir)))


def self_pair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.self_pair_events(valid(tables(spark, data_dir)))


def pair_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_event_rate(valid(tables(spark, data_dir)))


def top_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return P.top_pairs(valid(tables(spark, data_dir)), k)


def _kinematic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(events(tables(spark, data_dir), ["p1", "p2", "time", *KINEMATIC_FIELDS]))


def contact_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return kinematics.contact_velocity(_kinematic_events(spark, data_dir))


def pair_contact_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return kinematics.pair_contact_velocity(_kinematic_events(spark, data_dir))


# --- gaps -----------------------------------------------------------------------------

def _one_pair(spark, data_dir, a, b):
    return P.filter_pair(valid(tables(spark, data_dir), overlap=True), a, b)


def pair_timeline(spark: SparkSession, data_dir: str, a: float = DEFAULT_PAIR[0], b: float = DEFAULT_PAIR[1],
                  rows_per_task: int = RPT) -> DataFrame:
    return G.pair_timeline(_one_pair(spark, data_dir, a, b), rows_per_task).select(
        "event_index", "time", "is_overlap", "path", "line_no"
    )


def pair_gaps(spark: SparkSession, data_dir: str, a: float = DEFAULT_PAIR[0], b: float = DEFAULT_PAIR[1],
              drop_last: bool = False, rows_per_task: int = RPT) -> DataFrame:
    g = G.gaps(_one_pair(spark, data_dir, a, b), rows_per_task)
    if drop_last:
        g = G.drop_final_gap(g)
    return g.select("event_index", "is_overlap", "delta_t")


def pair_gaps_drop_last(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return pair_gaps(spark, data_dir, drop_last=True, rows_per_task=rows_per_task)


def pair_gap_series(spark: SparkSession, data_dir: str, a: float = DEFAULT_PAIR[0], b: float = DEFAULT_PAIR[1],
                    rows_per_task: int = RPT) -> DataFrame:
    return G.split_by_overlap(G.gaps(_one_pair(spark, data_dir, a, b), rows_per_task))


def _all_gaps(spark, data_dir, rows_per_task=RPT):
    return G.all_pair_gaps(valid(tables(spark, data_dir), overlap=True), rows_per_task)


def all_pair_gaps_view(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    """The gaps table, not persisted."""
    return _all_gaps(spark, data_dir, rows_per_task)


def all_pair_gaps(spark: SparkSession, data_dir: str, out: str | None = None, rows_per_task: int = RPT) -> DataFrame:
    """Writes the gaps table (Parquet) and returns it read back."""
    out = out or fresh_folder(spark, "gaps")
    _all_gaps(spark, data_dir, rows_per_task).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def min_gap_per_pair(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return G.min_gap_per_pair(_all_gaps(spark, data_dir, rows_per_task))


def pair_gap_stats(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return G.pair_gap_stats(_all_gaps(spark, data_dir, rows_per_task))


def gap_histogram(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return G.gap_histogram(G.all_pair_gaps(valid(tables(spark, data_dir)).withColumn(
        "is_overlap", F.lit(None).cast("boolean")), rows_per_task))


def approx_gap_quantiles(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return G.approx_gap_quantiles(G.all_pair_gaps(valid(tables(spark, data_dir)).withColumn(
        "is_overlap", F.lit(None).cast("boolean")), rows_per_task))


def smallest_gaps(spark: SparkSession, data_dir: str, k: int = 20, rows_per_task: int = RPT) -> DataFrame:
    return G.smallest_gaps(_all_gaps(spark, data_dir, rows_per_task), k)


def contact_episodes(spark: SparkSession, data_dir: str, quiet: float = 1.0, rows_per_task: int = RPT) -> DataFrame:
    return G.contact_episodes(valid(tables(spark, data_dir), overlap=True), quiet, rows_per_task)


def stuck_pairs(spark: SparkSession, data_dir: str, min_run: int = 5, rows_per_task: int = RPT) -> DataFrame:
    return G.stuck_pairs(valid(tables(spark, data_dir), overlap=True), min_run, rows_per_task)


# --- particles ------------------------------------------------------------------------

def _hits(spark, data_dir):
    return particle_hits(valid(tables(spark, data_dir)))


def particle_hits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hits(spark, data_dir)


def particle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.particle_counts(_hits(spark, data_dir))


def collision_count_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.count_frequency(Q.particle_counts(_hits(spark, data_dir)))


def collision_count_histogram(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    return Q.count_histogram(Q.particle_counts(_hits(spark, data_dir)), width)


def top_particles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return Q.top_particles(Q.particle_counts(_hits(spark, data_dir)), k)


def particle_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.first_seen(_hits(spark, data_dir))


def particle_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.last_seen(_hits(spark, data_dir))


def distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distinct_hits(_hits(spark, data_dir))


def hits_after_first(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return Q.hits_after_first(_hits(spark, data_dir), rows_per_task)


def hits_before_last(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return Q.hits_before_last(_hits(spark, data_dir), rows_per_task)


def particle_trimmed_sums(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    return Q.trimmed_sums(_hits(spark, data_dir), rows_per_task)


def particle_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.mean_interval(_hits(spark, data_dir))


def sorted_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sorted_mean_intervals(_hits(spark, data_dir))


def unique_particle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unique_particle_curve(_hits(spark, data_dir))


def particle_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.particle_partners(valid(tables(spark, data_dir)))


# --- time -----------------------------------------------------------------------------

def _written_valid(spark, data_dir, fields):
    """Valid events with some fields, written once: bins need the latest time before they can be counted."""
    return materialise(valid_events(events(tables(spark, data_dir), fields)), "valid-events")


def _written_flags(spark, data_dir):
    flagged = valid(tables(spark, data_dir), overlap=True).select("p1", "p2", "time", "is_overlap")
    return materialise(flagged, "flagged-events")


def max_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.max_time(valid(tables(spark, data_dir)))


def time_histogram(spark: SparkSession, data_dir: str, bins: int = 5000) -> DataFrame:
    return timeline.time_histogram(_written_valid(spark, data_dir, ["p1", "p2", "time"]), bins)


def phase_histogram(spark: SparkSession, data_dir: str, bins: int = 5000, period: int = 50, divisor: int = 10) -> DataFrame:
    return timeline.phase_histogram(time_histogram(spark, data_dir, bins), period, divisor)


def events_per_step(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    return timeline.events_per_step(_written_flags(spark, data_dir), steps)


def events_per_rank_step(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    valid = _written_valid(spark, data_dir, ["p1", "p2", "time"])
    return timeline.events_per_rank_step(valid, D.current_deliveries(tables(spark, data_dir).log_files), steps)


def overlap_by_time_bin(spark: SparkSession, data_dir: str, bins: int = 5000) -> DataFrame:
    return timeline.overlap_by_time_bin(_written_flags(spark, data_dir), bins)


def cumulative_event_curve(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    t = tables(spark, data_dir)
    numbered = number_lines(D.event_lines(t.log_files, t.log_lines), rows_per_task)
    from impactlog.operators.events import parse_events

    return timeline.cumulative_event_curve(parse_events(numbered, ["time"]))


def granular_temperature(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    return kinematics.granular_temperature(_written_valid(spark, data_dir, kinematics.VELOCITY_FIELDS), steps)


# --- places ---------------------------------------------------------------------------

def _placed_events(spark, data_dir):
    """Only one place per particle and time counts, so repeated rows need not be dropped first."""
    return valid_events(events(tables(spark, data_dir), places.PLACE_FIELDS, once=False))


def particle_free_flights(
    spark: SparkSession, data_dir: str, out: str | None = None, rows_per_task: int = RPT
) -> DataFrame:
    """Writes the flights table (Parquet) and returns it read back."""
    out = out or fresh_folder(spark, "flights")
    places.free_flights(_placed_events(spark, data_dir), rows_per_task).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def particle_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None, frames: int = 100, rows_per_task: int = RPT
) -> DataFrame:
    """Writes the frames table, one Parquet folder per frame, and returns it read back."""
    out = out or fresh_folder(spark, "snapshots")
    found = places.snapshots(_placed_events(spark, data_dir), frames, rows_per_task)
    # Written where they are made: a particle is in many frames, and its flights have been moved already.
    found.write.mode("errorifexists").partitionBy("frame").parquet(out)
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return spark.read.schema(kind).parquet(out).select(found.columns)


def mean_squared_displacement(spark: SparkSession, data_dir: str, lags: int = 100) -> DataFrame:
    return places.mean_squared_displacement(_written_valid(spark, data_dir, places.PLACE_FIELDS), lags)


def collision_density(spark: SparkSession, data_dir: str, side: float = 10.0) -> DataFrame:
    return places.collision_density(valid(tables(spark, data_dir), overlap=True), side)


def near_contacts(spark: SparkSession, data_dir: str, within: float = 1.0, reach: float = 5.0) -> DataFrame:
    return places.near_contacts(valid_events(events(tables(spark, data_dir), places.PLACE_FIELDS)), within, reach)


def disturbance_spread(spark: SparkSession, data_dir: str, source: float = 2.0) -> DataFrame:
    # Repeated contacts are dropped there, so repeated rows need not be dropped first.
    return _spread(valid_events(events(tables(spark, data_dir), ["p1", "p2", "time"], once=False)), source)


# --- approximate ----------------------------------------------------------------------

def approx_distinct_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_particles(valid(tables(spark, data_dir)))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_pairs(valid(tables(spark, data_dir)))


def approx_distinct_pairs_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_pairs_per_step(_written_valid(spark, data_dir, ["p1", "p2", "time"]))


def distinct_particles_by_range(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes one sketch per time step (Parquet) and answers all ranges of steps from them."""
    out = out or fresh_folder(spark, "particle-sketches")
    sketches = approx.particle_sketches(_written_valid(spark, data_dir, ["p1", "p2", "time"]))
    sketches.write.mode("errorifexists").parquet(out)
    return approx.distinct_particles_by_range(spark.read.parquet(out))


# --- graphs ---------------------------------------------------------------------------

def collision_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.collision_components(valid(tables(spark, data_dir)))


def overlap_clusters_by_step(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    return graph.overlap_clusters_by_step(valid(tables(spark, data_dir), overlap=True), width)


def collision_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.collision_cores(valid(tables(spark, data_dir)))


def collision_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.collision_triangles(valid(tables(spark, data_dir)))


# --- pair watch -----------------------------------------------------------------------

def normalize_pair_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize(tables(spark, data_dir).pair_watch)


def pair_watch_gaps(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    t = tables(spark, data_dir)
    return _watch_gaps(valid(t, overlap=True), _normalize(t.pair_watch), rows_per_task)


def pair_gap_series_by_request(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    t = tables(spark, data_dir)
    return _watch_series(valid(t, overlap=True), _normalize(t.pair_watch), rows_per_task)


def pair_watch_summary(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    t = tables(spark, data_dir)
    return _watch_summary(valid(t), _normalize(t.pair_watch), rows_per_task)


# --- full tables ----------------------------------------------------------------------

def numbered_events(spark: SparkSession, data_dir: str, rows_per_task: int = RPT) -> DataFrame:
    """(seq, path, line_no, 17 fields) of every event line, numbered in file order."""
    from impactlog.operators.events import parse_events

    t = tables(spark, data_dir)
    numbered = number_lines(D.event_lines(t.log_files, t.log_lines).drop("file_id"), rows_per_task)
    return parse_events(numbered).select("seq", "path", "line_no", *EVENT_FIELDS)
