"""Run one job over a landed folder and write its result as Parquet.

    spark-submit --py-files contrail.zip -m contrail <job> <landed folder> <output path>
    python -m contrail consolidate_flights /data/landed /data/out/flights

Jobs are listed by ``python -m contrail --list``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from contrail.plans import airline_tables, avro_jobs, corrections, flights, flyer_stats, lake, load_test, reports
from contrail.session import configure
from contrail.streaming import avro_flow, flight_table
from contrail.streaming import jobs as streams

JOBS = {
    fn.__name__: fn
    for fn in (
        flights.consolidate_flights,
        flights.decode_booking_json,
        flights.decode_flight_json,
        flights.format_times,
        flights.quarantine_bad_records,
        flights.encode_flight_json,
        flyer_stats.flyer_stats,
        flyer_stats.flyer_stats_daily,
        flyer_stats.flyer_minute_windows,
        flyer_stats.flyer_lifetime_totals,
        flyer_stats.flight_minutes_tolerant,
        flyer_stats.flight_minutes_strict,
        flyer_stats.flyer_stats_from_bookings,
        reports.route_bookings,
        reports.arrivals_per_airport_day,
        reports.top_routes,
        reports.flyer_skew_report,
        reports.heavy_hitter_flyers,
        reports.agency_bookings,
        reports.duration_mismatches,
        reports.approx_distinct_flyers_per_route,
        reports.approx_price_quantiles,
        reports.sample_bookings,
        reports.feed_quality_report,
        reports.late_records,
        reports.dedupe_replayed_records,
        reports.itinerary_chains,
        reports.next_flight_per_flyer,
        reports.double_booked_flights,
        reports.rebooking_options,
        load_test.generate_bookings,
        corrections.restate_avro_prices,
        corrections.erase_flyer,
        avro_jobs.decode_booking_avro,
        avro_jobs.avro_frame_audit,
        avro_jobs.avro_to_json,
        avro_jobs.consolidate_tables,
        avro_jobs.repeated_confirmation_codes,
        avro_jobs.encode_flyer_stats_avro,
        avro_jobs.json_to_avro,
        avro_flow.consolidate_flights_avro,
        avro_flow.flyer_stats_avro,
        avro_jobs.evolve_bookings,
        airline_tables.ingest_bookings,
        airline_tables.ingest_bookings_daily,
        airline_tables.compact_sunset_table,
        lake.upsert_sunset_merge_on_read,
        lake.upsert_sunset_copy_on_write,
        lake.booking_history,
        airline_tables.flights_from_lake_tables,
        lake.describe_airline_table,
        lake.flights_view_insert,
        streams.consolidate_flights_stream,
        streams.fan_out_flights,
        streams.flight_table_append_stream,
        streams.ingest_bookings_stream,
        streams.flyer_stats_stream,
        streams.flyer_stats_from_bookings_stream,
        streams.dedupe_stream_within_watermark,
        avro_flow.live_flyer_totals,
        flight_table.consolidate_tables_stream,
    )
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("folder", nargs="?", help="folder of landed tables, one <table>.parquet each")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.folder or not args.output:
        parser.error("job, folder and output are required")
    spark = configure(SparkSession.builder.appName(f"contrail {args.job}").getOrCreate())
    JOBS[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
