"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input (``itineraries``, ``trip_segments``,
``segment_messages``). Jobs that write (zones, result tables, stream sinks and their
checkpoints) keep their output under ``spark.farelake.output.dir``, where the next run goes
on from it, or else in a new folder under the shared one, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.plans import analytics, approximate, cleaning, connections, daily_load, journeys, models, network, pipeline, reports
from farelake.schemas import CLEAN_ITINERARY_COLUMNS, CLEAN_ITINERARY_FIELDS
from farelake.session import job_folder
from farelake.sources.files import read_input, read_table, read_zone
from farelake.sources.messages import Topic, configured_topic, decode_messages, publish_messages, read_messages
from farelake.sources.zones import derived_zone
from farelake.streaming import jobs as stream_jobs
from farelake.streaming import transforms
from farelake.streaming.sinks import JdbcTable, result_store

ITINERARIES = "itineraries"
TRIP_SEGMENTS = "trip_segments"
SEGMENT_MESSAGES = "segment_messages"

TRANSFORMED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in CLEAN_ITINERARY_FIELDS] + [T.StructField("searchDate", T.DateType(), True)]
    + [T.StructField(n, T.LongType(), True) for n in ("departsAt", "arrivesAt")]
)


def raw_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw itinerary export, every column text."""
    return read_input(spark, data_dir, ITINERARIES)


def transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transformed zone of the export: cleaned rows, their search date and first and last times.

    Built once per state of the export and shared by every report, as the nightly
    pipeline does, so reports scan typed Parquet instead of re-parsing text.
    """
    source = f"{data_dir.rstrip('/')}/{ITINERARIES}.parquet"
    folder = derived_zone(
        spark, source, f"itineraries_transformed_v{cleaning.RULES_VERSION}",
        lambda: cleaning.clean_keeping_times(raw_itineraries(spark, data_dir)),
    )
    return spark.read.schema(TRANSFORMED_SCHEMA).parquet(folder)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned itineraries that the reports read."""
    return transformed(spark, data_dir).select(*CLEAN_ITINERARY_COLUMNS)


# Cleaning and load checks.


def clean_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned itineraries, written once as the typed transformed zone and read back.

    Typing, duration conversion and the completeness rule are those of
    ``cleaning.clean_itineraries``.
    """
    return cleaned(spark, data_dir)


def clean_itineraries_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning that also drops durations without both an hours and a minutes part."""
    return cleaning.clean_itineraries_strict(raw_itineraries(spark, data_dir))


def travel_duration_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw duration text (NULL as its own row), its minutes and its row count."""
    return cleaning.travel_duration_catalog(raw_itineraries(spark, data_dir))


def dedupe_raw_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row (all columns as exact text, NULL equal to NULL), with copies."""
    return cleaning.dedupe_raw_itineraries(raw_itineraries(spark, data_dir))


def itinerary_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw column: total rows, missing values, values failing their type, distinct texts."""
    return cleaning.itinerary_quality_profile(raw_itineraries(spark, data_dir))


# The ten reports.


def route_avg_base_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare of each directed route."""
    return reports.route_avg_base_fare(cleaned(spark, data_dir))


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest, longest and mean travel minutes of each directed route."""
    return reports.route_duration_stats(cleaned(spark, data_dir))


def fare_vs_route_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each itinerary's total fare minus the mean total fare of its route (itself included)."""
    return reports.fare_vs_route_avg(cleaned(spark, data_dir))


def route_daily_cumulative_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare total per route and flight day, with a running total over the route's days."""
    return reports.route_daily_cumulative_income(cleaned(spark, data_dir))


def airport_non_stop_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of non-stop itineraries per origin, ranked highest first; ties share a rank."""
    return reports.airport_non_stop_rank(cleaned(spark, data_dir))


def route_distance_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each itinerary's miles beside the shortest and longest miles of its route."""
    return reports.route_distance_bounds(cleaned(spark, data_dir))


def monthly_route_max_fare_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest fare per route and month; the routes of each month numbered from dearest down."""
    return reports.monthly_route_max_fare_rank(cleaned(spark, data_dir))


def airport_running_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level running fare total per origin over (flightDate, totalFare, legId)."""
    return reports.airport_running_income(cleaned(spark, data_dir))


def airport_monthly_cumulative_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare total per origin and flight month, with a running total over the origin's months."""
    return reports.airport_monthly_cumulative_income(cleaned(spark, data_dir))


def airport_avg_fare_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each itinerary with its origin's mean fare and the rank of that mean over all rows."""
    return reports.airport_avg_fare_rank(cleaned(spark, data_dir))


# Further fare analytics.


def cleaned_with_search_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose search date is a valid date, with it typed."""
    return transformed(spark, data_dir).where(F.col("searchDate").isNotNull())


def route_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of total fare per route, linearly interpolated."""
    return analytics.route_fare_percentiles(cleaned(spark, data_dir))


def route_distinct_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct legs and of itinerary rows per route."""
    return analytics.route_distinct_legs(cleaned(spark, data_dir))


def fare_by_days_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare by days between search and flight, non-stop and connecting apart."""
    return analytics.fare_by_days_ahead(cleaned_with_search_date(spark, data_dir))


def cheapest_itinerary_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest offer per route and flight day (smallest legId among equal fares), with the offer count."""
    return analytics.cheapest_itinerary_per_route_day(cleaned(spark, data_dir))


def top_routes_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` routes with the highest fare income, numbered 1..k; ties by origin, destination."""
    return analytics.top_routes_by_income(cleaned(spark, data_dir))


def leg_fare_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leg's cheapest fare per search date and its change since the leg's previous search date."""
    return analytics.leg_fare_changes(cleaned_with_search_date(spark, data_dir))


def nonstop_fare_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare of non-stop minus mean fare of connecting itineraries, per route."""
    return analytics.nonstop_fare_premium(cleaned(spark, data_dir))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itineraries whose fare lies more than ``threshold`` population standard deviations from the route mean."""
    return analytics.fare_outliers_by_route(cleaned(spark, data_dir))


def route_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and counts at route-month (0), origin-month (1), origin (2) and overall (3) levels."""
    return analytics.route_monthly_rollup(cleaned(spark, data_dir))


def weekday_fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare by origin and ISO weekday of the flight (1 = Monday ... 7 = Sunday)."""
    return analytics.weekday_fare_profile(cleaned(spark, data_dir))


def fare_per_mile_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare income per mile on each route, over rows with a positive distance."""
    return analytics.fare_per_mile_by_route(cleaned(spark, data_dir))


def fare_by_seats_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total fare by seats left at search time, non-stop and connecting apart."""
    return analytics.fare_by_seats_remaining(cleaned(spark, data_dir))


def route_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per route in fare buckets of ``width`` dollars, labelled by their lower bound."""
    return analytics.route_fare_histogram(cleaned(spark, data_dir))


def monthly_route_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's monthly mean fare and its percent change from the calendar month before."""
    return analytics.monthly_route_fare_trend(cleaned(spark, data_dir))


def airport_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destinations served by each origin, and its itinerary count."""
    return analytics.airport_destination_counts(cleaned(spark, data_dir))


def like_for_like_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fare index over products sold in both months, so that a changed mix leaves it alone."""
    return analytics.like_for_like_fare_index(cleaned_with_search_date(spark, data_dir))


def cheapest_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route and departure day, the cheapest way out and back within two weeks."""
    return journeys.cheapest_round_trips(cleaned(spark, data_dir))


def split_ticket_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest two separate tickets for each route and day, against the cheapest single one."""
    return journeys.split_ticket_savings(transformed(spark, data_dir))


def hidden_city_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connecting offers cheaper than flying only to their connection airport."""
    return journeys.hidden_city_fares(cleaned(spark, data_dir), _trips(spark, data_dir))


# Approximate summaries and sampling.


def route_fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of total fare per route."""
    return approximate.route_fare_quantiles_approx(cleaned(spark, data_dir))


def route_distinct_legs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct legs per route from a HyperLogLog++ sketch."""
    return approximate.route_distinct_legs_approx(cleaned(spark, data_dir))


def heavy_hitter_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least ``share`` of all itineraries, found with a frequent-items summary."""
    return approximate.heavy_hitter_routes_approx(cleaned(spark, data_dir))


def stratified_itinerary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ``fraction`` of every route's itineraries (at least one), uniformly at random."""
    return approximate.stratified_itinerary_sample(cleaned(spark, data_dir))


# Pipeline steps that write zones and tables.


def ingest_raw_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export in the raw zone, replacing the previous load, and read it back."""
    zone = f"{job_folder(spark, 'raw_zone')}/itineraries"
    export = raw_itineraries(spark, data_dir)
    return pipeline.ingest_raw(export, zone)


def quarantine_bad_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transformed zone and, beside it, the rows cleaning drops; return the latter."""
    root = job_folder(spark, "zones")
    pipeline.transform_zone(raw_itineraries(spark, data_dir), f"{root}/transformed", f"{root}/quarantine")
    return cleaning.quarantine_summary(read_zone(spark, f"{root}/quarantine", "parquet"))


def nightly_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export, clean it and store the ten reports, replacing the previous run; report the counts.

    Reports go to the configured JDBC database, or else to Parquet tables under the shared folder.
    """
    root = job_folder(spark, "nightly")
    store = _report_store(spark, root)
    export = raw_itineraries(spark, data_dir)
    return pipeline.nightly_report_run(export, f"{root}/raw", f"{root}/transformed", store)


def daily_load_run(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load the exports that arrived in ``data_dir`` since the last run and renew the ten reports; return the load log.

    ``data_dir`` has a folder ``export=<name>`` of header CSV files for each export, moved there when
    complete. Runs with the same ``state`` folder continue one another; by default that is the job's.
    """
    root = state or job_folder(spark, "daily_load")
    return daily_load.daily_load_run(spark, data_dir.rstrip("/"), root, _report_store(spark, root))


def export_report_to_database(
    spark: SparkSession,
    data_dir: str,
    report: str = "airport_monthly_cumulative_income",
    table: str | None = None,
) -> DataFrame:
    """Store a report as a table, replacing the previous one, and read the table back.

    The table is in the configured JDBC database, or else a Parquet table under the shared folder.
    """
    store = result_store(spark, table or report)
    built = reports.REPORTS[report](cleaned(spark, data_dir))
    if isinstance(store, JdbcTable):
        return pipeline.export_report(built, store.url, store.table, store.properties)
    store.replace(built)
    return store.read(spark).drop("batch_id")


def clean_zone_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned rows by flight month, replacing the months present, and read the zone back."""
    zone = f"{job_folder(spark, 'monthly_zone')}/itineraries"
    clean = cleaned(spark, data_dir)
    return pipeline.clean_zone_by_month(clean, zone)


def leg_latest_fare_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the load into the table of each leg's latest offer."""
    table = pipeline.LatestFareTable(spark, job_folder(spark, "latest_fares"))
    load = cleaned_with_search_date(spark, data_dir)
    return table.merge(load)


def _report_store(spark: SparkSession, root: str) -> pipeline.ReportStore:
    """Where reports are stored: a JDBC database (``url``) or a folder of Parquet tables."""
    store = result_store(spark, "reports")
    if isinstance(store, JdbcTable):
        return pipeline.ReportStore(url=store.url, properties=store.properties)
    return pipeline.ReportStore(folder=f"{root}/reports")


# Trip-message jobs.


def _records(spark: SparkSession, data_dir: str, stream: bool = True) -> DataFrame:
    """The configured topic's records, or else the recorded ones in ``data_dir``, as a stream or a batch."""
    topic = configured_topic(spark)
    if topic:
        return topic.subscribe(spark, stream)
    return read_messages(spark, "parquet", path=f"{data_dir.rstrip('/')}/{SEGMENT_MESSAGES}.parquet", stream=stream)


def decode_segment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded topic record decoded into a typed trip row by the 21-field layout."""
    return decode_messages(_records(spark, data_dir, stream=False))


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not decode cleanly, landed in their own folder with the reason."""
    root = job_folder(spark, "message_quarantine")
    return stream_jobs.quarantine_stream(_records(spark, data_dir), f"{root}/out", f"{root}/checkpoint")


def publish_segment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every trip of the replay file as one message, here to a Parquet folder."""
    path = f"{job_folder(spark, 'published')}/messages"
    publish_messages(read_table(spark, data_dir, TRIP_SEGMENTS), sink="parquet", path=path)
    return spark.read.parquet(path)


def stream_fleet_usage_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fleet totals; each micro-batch appends the groups it changed (update mode)."""
    root = job_folder(spark, "fleet_usage")
    store = result_store(spark, "fleet_usage")
    return stream_jobs.fleet_usage_stream(_records(spark, data_dir), store, f"{root}/checkpoint")


def stream_fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current totals per airline and aircraft type from the fleet change log."""
    return stream_jobs.fleet_usage_latest(stream_fleet_usage_changelog(spark, data_dir))


def stream_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips against the connecting legs of the transformed zone (read once)."""
    root = job_folder(spark, "layovers")
    clean = cleaned(spark, data_dir)
    store = result_store(spark, "layovers")
    log = stream_jobs.layovers_stream(
        _records(spark, data_dir), transforms.connecting_legs(clean), store, f"{root}/checkpoint"
    )
    return log.drop("batch_id")


def stream_daily_airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete daily airline counts as stored by the latest micro-batch."""
    root = job_folder(spark, "daily_counts")
    store = result_store(spark, "daily_airline_counts")
    log = stream_jobs.daily_airline_counts_stream(_records(spark, data_dir), store, f"{root}/checkpoint")
    return stream_jobs.latest_daily_counts(log)


def stream_hub_layover_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-connection-airport layover statistics, changed groups appended each batch."""
    root = job_folder(spark, "hub_layovers")
    store = result_store(spark, "hub_layover_stats")
    return stream_jobs.hub_layover_stats_stream(_records(spark, data_dir), store, f"{root}/checkpoint")


def stream_hourly_departures_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalised hourly departure counts, appended to files once their hour is closed."""
    root = job_folder(spark, "hourly_departures")
    # A topic has few partitions.
    known = _records(spark, data_dir, stream=False).select("partition").distinct().collect()
    partitions = sorted(r.partition for r in known)
    return stream_jobs.hourly_departures_stream(_records(spark, data_dir), partitions, f"{root}/out", f"{root}/checkpoint")


def stream_segments_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded records into day folders with exactly-once commits; read the folder back."""
    root = job_folder(spark, "segments")
    landed = stream_jobs.segments_to_files(_records(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    return landed.select(
        "partition",
        "offset",
        "broker_timestamp",
        "legId",
        "firstSegmentDepartureTimeRaw",
        "firstSegmentAirlineName",
        "firstSegmentEquipmentDescription",
        "departure_day",
    )


def stream_origin_distinct_legs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct legs per departure airport, changed groups appended each batch."""
    root = job_folder(spark, "origin_legs")
    store = result_store(spark, "origin_distinct_legs")
    return stream_jobs.origin_distinct_legs_stream(_records(spark, data_dir), store, f"{root}/checkpoint")


def stream_dedup_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record and copy count of every distinct message text, kept as streaming state."""
    root = job_folder(spark, "dedup")
    store = result_store(spark, "first_copies")
    return stream_jobs.dedup_retries_stream(_records(spark, data_dir), store, f"{root}/checkpoint")


def streamed_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed trip priced with the fare its leg was last offered at when the message arrived."""
    history = transforms.offer_history(cleaned_with_search_date(spark, data_dir))
    root, store = job_folder(spark, "trip_fares"), result_store(spark, "trip_fares")
    return stream_jobs.trip_fares_stream(_records(spark, data_dir), history, store, f"{root}/checkpoint").drop("batch_id")


def stream_schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed trips whose departure differs from the one last published for their leg."""
    root, store = job_folder(spark, "schedule_changes"), result_store(spark, "schedule_changes")
    return stream_jobs.schedule_changes_stream(_records(spark, data_dir), store, f"{root}/checkpoint").drop("batch_id")


def realtime_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the replay file's trips, run the three trip reports on them, and count what was stored."""
    root = job_folder(spark, "realtime")
    topic = configured_topic(spark) or Topic(path=f"{root}/topic")
    legs = transforms.connecting_legs(cleaned(spark, data_dir))
    store = lambda name: result_store(spark, f"realtime_{name}")
    return stream_jobs.realtime_reports(read_table(spark, data_dir, TRIP_SEGMENTS), legs, topic, store, f"{root}/checkpoints")


def stream_late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic records and store, per micro-batch, those that arrived over a day late.

    Runs ``stream_jobs.late_messages_stream``; the per-partition maximum departure is carried
    between micro-batches in its own small state table.
    """
    root = job_folder(spark, "late_audit")
    store = result_store(spark, "late_messages")
    state = result_store(spark, "late_messages_state")
    log = stream_jobs.late_messages_stream(_records(spark, data_dir), store, state, f"{root}/checkpoint")
    return log.drop("batch_id")


# Route network.


def airport_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flights from every airport to every other airport it can reach."""
    return network.airport_reachability(cleaned(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each airport with routes weighted by itinerary counts."""
    return network.airport_pagerank(cleaned(spark, data_dir))


def route_shortest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least miles between airports over chains of non-stop flights."""
    return network.route_shortest_distance(cleaned(spark, data_dir))


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport with the smallest airport text of its undirected connected group."""
    return network.airport_connected_components(cleaned(spark, data_dir))


# Learned fare models.


def fare_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model on the non-held-out rows, save it, and predict the held-out rows."""
    path = f"{job_folder(spark, 'models')}/fare_model"
    return models.fare_regression(cleaned(spark, data_dir), path)


def fare_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each fare lies from what the fare model expects, in route-typical errors."""
    path = f"{job_folder(spark, 'models')}/fare_anomaly_model"
    return models.fare_anomaly_scores(cleaned(spark, data_dir), path)


def buy_or_wait_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of falling fares, and predict the offers of the held-out legs."""
    path = f"{job_folder(spark, 'models')}/buy_or_wait"
    return models.buy_or_wait(cleaned_with_search_date(spark, data_dir), path)


def route_fare_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes grouped by k-means on standardised (mean fare, mean distance, non-stop share)."""
    path = f"{job_folder(spark, 'models')}/route_clusters"
    return models.route_fare_clusters(cleaned(spark, data_dir), model_path=path)


# Connection analytics.


def airline_interline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each airline's connecting trips whose second segment is on another airline."""
    return connections.airline_interline_share(read_input(spark, data_dir, TRIP_SEGMENTS))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay file's trips with missing values as NULL and times as instants."""
    return connections.typed_trips(read_input(spark, data_dir, TRIP_SEGMENTS))


def rebook_missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trip that misses its onward flight, the next one to the same destination."""
    return connections.rebook_missed_connections(_trips(spark, data_dir))


def trip_offer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, whether the trips and the connecting offers agree, or one side lacks it."""
    return connections.trip_offer_reconciliation(_trips(spark, data_dir), cleaned(spark, data_dir))
