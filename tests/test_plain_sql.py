"""Each query whose result plain SQL can state agrees with that SQL run on DuckDB."""

import pytest

from contrail.plans import (drop_reports, gold_reports, jobs, monthly, plain_sql, raw_reports, revision_reports,
                            silver_reports, stream_jobs)
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.silver_curated, plain_sql.SILVER_CURATED_SQL),
    (jobs.silver_direct, plain_sql.SILVER_DIRECT_SQL),
    (jobs.gold_curated, plain_sql.gold_curated_sql()),
    (jobs.gold_direct, plain_sql.GOLD_DIRECT_SQL),
    (jobs.refresh_layers_curated, plain_sql.REFRESH_LAYERS_CURATED_SQL),
    (jobs.conformed_route_stats, jobs.CONFORMED_ROUTE_STATS_SQL),
    (monthly.route_stats_between, monthly.ROUTE_STATS_BETWEEN_SQL),
    (jobs.flight_row_repair, jobs.FLIGHT_ROW_REPAIR_SQL),
    (jobs.dedup_raw_rows, plain_sql.DEDUP_RAW_ROWS_SQL),
    (jobs.nullify_na_tokens, plain_sql.NULLIFY_NA_TOKENS_SQL),
    (jobs.route_flight_counts, plain_sql.ROUTE_FLIGHT_COUNTS_SQL),
    (drop_reports.bronze_row_count, drop_reports.BRONZE_ROW_COUNT_SQL),
    (drop_reports.resend_file_detection, drop_reports.RESEND_FILE_DETECTION_SQL),
    (silver_reports.origin_departure_delays, silver_reports.ORIGIN_DEPARTURE_DELAYS_SQL),
    (silver_reports.departure_hour_profile, silver_reports.DEPARTURE_HOUR_PROFILE_SQL),
    (silver_reports.airport_daily_operations, silver_reports.AIRPORT_DAILY_OPERATIONS_SQL),
    (silver_reports.disruption_days, silver_reports.DISRUPTION_DAYS_SQL),
    (silver_reports.route_delay_percentiles, silver_reports.ROUTE_DELAY_PERCENTILES_SQL),
    (silver_reports.delay_cause_sum_check, silver_reports.DELAY_CAUSE_SUM_CHECK_SQL),
    (silver_reports.cancellation_reason_breakdown, silver_reports.CANCELLATION_REASON_BREAKDOWN_SQL),
    (silver_reports.route_delay_credibility, silver_reports.ROUTE_DELAY_CREDIBILITY_SQL),
    (silver_reports.yearly_route_delay_change, silver_reports.YEARLY_ROUTE_DELAY_CHANGE_SQL),
    (silver_reports.arrival_delay_histogram, silver_reports.ARRIVAL_DELAY_HISTOGRAM_SQL),
    (silver_reports.state_pair_traffic, silver_reports.STATE_PAIR_TRAFFIC_SQL),
    (silver_reports.flight_key_conflicts, silver_reports.FLIGHT_KEY_CONFLICTS_SQL),
    (silver_reports.carrier_network_size, silver_reports.CARRIER_NETWORK_SIZE_SQL),
    (silver_reports.cancellation_code_audit, silver_reports.CANCELLATION_CODE_AUDIT_SQL),
    (silver_reports.missed_connections, silver_reports.MISSED_CONNECTIONS_SQL),
    (silver_reports.carrier_monthly_performance, silver_reports.CARRIER_MONTHLY_PERFORMANCE_SQL),
    (silver_reports.delay_cause_share, silver_reports.DELAY_CAUSE_SHARE_SQL),
    (silver_reports.audit_missing_causes, silver_reports.AUDIT_MISSING_CAUSES_SQL),
    (silver_reports.worst_airlines_by_arrival_delay, silver_reports.WORST_AIRLINES_BY_ARRIVAL_DELAY_SQL),
    (silver_reports.worst_airlines_by_cancellation_rate, silver_reports.WORST_AIRLINES_BY_CANCELLATION_RATE_SQL),
    (gold_reports.gold_route_stats_min_100, gold_reports.GOLD_ROUTE_STATS_MIN_100_SQL),
    (gold_reports.audit_small_samples, gold_reports.AUDIT_SMALL_SAMPLES_SQL),
    (gold_reports.route_rank_within_airline, gold_reports.ROUTE_RANK_WITHIN_AIRLINE_SQL),
    (gold_reports.worst_routes_by_arrival_delay, gold_reports.WORST_ROUTES_BY_ARRIVAL_DELAY_SQL),
    (gold_reports.worst_routes_by_cancellation_rate, gold_reports.WORST_ROUTES_BY_CANCELLATION_RATE_SQL),
    (raw_reports.audit_nan_counts, raw_reports.AUDIT_NAN_COUNTS_SQL),
    (raw_reports.na_token_census, raw_reports.NA_TOKEN_CENSUS_SQL),
    (raw_reports.silver_reject_reasons, raw_reports.SILVER_REJECT_REASONS_SQL),
    (raw_reports.airline_name_conformance, raw_reports.AIRLINE_NAME_CONFORMANCE_SQL),
    (raw_reports.airport_city_conformance, raw_reports.AIRPORT_CITY_CONFORMANCE_SQL),
    (raw_reports.city_name_suggestions, raw_reports.CITY_NAME_SUGGESTIONS_SQL),
    (raw_reports.route_volume_heavy_hitters, raw_reports.ROUTE_VOLUME_HEAVY_HITTERS_SQL),
    (revision_reports.revisions_latest_per_flight, revision_reports.REVISIONS_LATEST_PER_FLIGHT_SQL),
    (revision_reports.revision_arrival_lag, revision_reports.REVISION_ARRIVAL_LAG_SQL),
    (revision_reports.revisions_upsert_silver, revision_reports.REVISIONS_UPSERT_SILVER_SQL),
    (revision_reports.flight_state_history, revision_reports.FLIGHT_STATE_HISTORY_SQL),
    (revision_reports.revision_orphans, revision_reports.REVISION_ORPHANS_SQL),
    (revision_reports.revision_status_flips, revision_reports.REVISION_STATUS_FLIPS_SQL),
    (raw_reports.carrier_name_history, raw_reports.CARRIER_NAME_HISTORY_SQL),
    (revision_reports.gold_after_revisions, revision_reports.GOLD_AFTER_REVISIONS_SQL),
    (stream_jobs.stream_gold_after_revisions, revision_reports.GOLD_AFTER_REVISIONS_SQL),
    (stream_jobs.stream_cancellation_alerts, stream_jobs.CANCELLATION_ALERTS_SQL),
    (stream_jobs.stream_revisions_latest, revision_reports.REVISIONS_LATEST_PER_FLIGHT_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_plain_sql(spark, data_root, which, query, sql):
    base = f"{data_root}/{which}"
    expected = duck(base).execute(sql).df()
    got = query(spark, base)
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(got, expected)
