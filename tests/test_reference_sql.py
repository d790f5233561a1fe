"""Every report against its reference SQL, run by DuckDB on the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from roadwatch.operators import arrival, congestion, exit_lanes, quality, segment_speed, speeding
from roadwatch.operators import trips
from roadwatch.operators.vehicle_speed import VEHICLE_WINDOW_SPEED_SQL
from roadwatch.plans import ingest, reports, traffic_table
from roadwatch.streaming import ingest as stream_ingest
from roadwatch.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck

CASES = {
    "exit_lane_counts": (reports.exit_lane_counts_report, exit_lanes.EXIT_LANE_COUNTS_SQL),
    "lane_report_counts": (reports.lane_report_counts_report,
                           exit_lanes.LANE_REPORT_COUNTS_SQL),
    "exit_lane_counts_windowed": (reports.exit_lane_counts_windowed_report,
                                  exit_lanes.EXIT_LANE_COUNTS_WINDOWED_SQL),
    "exit_lane_vehicles": (reports.exit_lane_vehicles_report, exit_lanes.EXIT_LANE_VEHICLES_SQL),
    "vehicle_window_speed": (reports.vehicle_window_speed_report, VEHICLE_WINDOW_SPEED_SQL),
    "speeding_vehicles": (reports.speeding_vehicles_report, speeding.SPEEDING_VEHICLES_SQL),
    "speeding_vehicle_rows": (reports.speeding_vehicle_rows_report,
                              speeding.SPEEDING_VEHICLE_ROWS_SQL),
    "speeding_vehicles_by_check": (reports.speeding_vehicles_by_check_report,
                                   speeding.SPEEDING_VEHICLES_BY_CHECK_SQL),
    "segment_avg_speed": (reports.segment_avg_speed_report, segment_speed.SEGMENT_AVG_SPEED_SQL),
    "segment_avg_speed_all": (reports.segment_avg_speed_all_report,
                              segment_speed.SEGMENT_AVG_SPEED_ALL_SQL),
    "fastest_vehicle": (reports.fastest_vehicle_report, segment_speed.FASTEST_VEHICLE_SQL),
    "fastest_vehicle_all": (reports.fastest_vehicle_all_report,
                            segment_speed.FASTEST_VEHICLE_ALL_SQL),
    "segment_speed_report": (reports.segment_speed_report, segment_speed.SEGMENT_SPEED_REPORT_SQL),
    "vehicle_trips": (reports.vehicle_trips_report, trips.VEHICLE_TRIPS_SQL),
    "congestion_episodes": (reports.congestion_episodes_report,
                            congestion.CONGESTION_EPISODES_SQL),
    "traffic_jams": (reports.traffic_jams_report, congestion.TRAFFIC_JAMS_SQL),
    "section_speeding": (reports.section_speeding_report, reports.SECTION_SPEEDING_SQL),
    "peak_traffic": (reports.peak_traffic_report, trips.PEAK_TRAFFIC_SQL),
    "segment_traffic_lines": (traffic_table.segment_traffic_lines,
                              traffic_table.SEGMENT_TRAFFIC_LINES_SQL),
    "speeding_vehicles_lines_exact": (ingest.speeding_vehicles_lines_exact,
                                      ingest.SPEEDING_VEHICLES_LINES_EXACT_SQL),
    "exit_reports": (reports.exit_reports_report, reports.EXIT_REPORTS_SQL),
    "eastbound_range_reports": (reports.eastbound_range_reports_report,
                                reports.EASTBOUND_RANGE_REPORTS_SQL),
    "segment_reports": (reports.segment_reports_report, reports.SEGMENT_REPORTS_SQL),
    "dedup_reports": (reports.dedup_reports_report, quality.DEDUP_REPORTS_SQL),
    "report_range_violations": (reports.report_range_violations_report,
                                quality.REPORT_RANGE_VIOLATIONS_SQL),
    "export_reports_csv": (reports.export_reports_csv_report, quality.EXPORT_REPORTS_CSV_SQL),
    "late_reports": (reports.late_reports_report, arrival.LATE_REPORTS_SQL),
    "ingest_report_files": (ingest.ingest_report_files, ingest.INGEST_REPORT_FILES_SQL),
    "ingest_reports_quarantine": (ingest.ingest_reports_quarantine,
                                  ingest.INGEST_REPORTS_QUARANTINE_SQL),
    "exit_lane_counts_lines": (ingest.exit_lane_counts_lines, ingest.EXIT_LANE_COUNTS_LINES_SQL),
    "speeding_vehicles_lines": (ingest.speeding_vehicles_lines, ingest.SPEEDING_VEHICLES_LINES_SQL),
    "segment_speed_report_lines": (ingest.segment_speed_report_lines,
                                   ingest.SEGMENT_SPEED_REPORT_LINES_SQL),
    "exit_lane_counts_stream": (streams.exit_lane_counts_stream,
                                streams.EXIT_LANE_COUNTS_STREAM_SQL),
    "vehicle_window_speed_stream": (streams.vehicle_window_speed_stream,
                                    streams.VEHICLE_WINDOW_SPEED_STREAM_SQL),
    "speeding_vehicles_stream": (streams.speeding_vehicles_stream,
                                 streams.SPEEDING_VEHICLES_STREAM_SQL),
    "segment_speed_report_stream": (streams.segment_speed_report_stream,
                                    streams.SEGMENT_SPEED_REPORT_STREAM_SQL),
    "speeding_vehicles_by_check_stream": (streams.speeding_vehicles_by_check_stream,
                                          streams.SPEEDING_VEHICLES_BY_CHECK_STREAM_SQL),
    "ingest_reports_stream": (stream_ingest.ingest_reports_stream,
                              ingest.INGEST_REPORTS_QUARANTINE_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, tables, name):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_dir, tables)
    actual = job(spark, tables_dir).collect()
    expected = duck(tables_dir).execute(sql).fetchall()
    assert_same_rows(actual, expected)
