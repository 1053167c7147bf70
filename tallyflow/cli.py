"""Command-line runner: ``python -m tallyflow <job> --data DIR --out PATH [--param name=value …]``.

Runs one job over the tables in ``--data`` and writes its result to
``--out`` (Parquet by default).  Parameters are passed to the job as
keyword arguments; numbers, and JSON lists and objects such as
``source={"kafka.bootstrap.servers": "host:9092"}``, are converted; other
values stay text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from tallyflow.plans import ads, cdn, consumer, databases, flowers, graphs, searches, social, streams, tables, text, vehicles, weblog
from tallyflow.session import build_session

JOBS = {
    "top_ads_by_province": ads.top_ads_by_province,
    "top_ads_by_province_hour": ads.top_ads_by_province_hour,
    "ad_clicks_parse": ads.ad_clicks_parse,
    "ad_requests_parse": ads.ad_requests_parse,
    "ad_impressions_clicks": ads.ad_impressions_clicks,
    "approx_ad_unique_users": ads.approx_ad_unique_users,
    "cdn_log_parse": cdn.cdn_log_parse,
    "cdn_unique_ips": cdn.cdn_unique_ips,
    "video_unique_ips": cdn.video_unique_ips,
    "cdn_hourly_requests": cdn.cdn_hourly_requests,
    "cdn_status_hourly": cdn.cdn_status_hourly,
    "approx_cdn_unique_ips": cdn.approx_cdn_unique_ips,
    "approx_video_unique_ips": cdn.approx_video_unique_ips,
    "http_log_validate": weblog.http_log_validate,
    "requests_by_city": weblog.requests_by_city,
    "city_hourly_requests": weblog.city_hourly_requests,
    "domain_top_urls": weblog.domain_top_urls,
    "top_client_ips": weblog.top_client_ips,
    "friend_lists_parse": social.friend_lists_parse,
    "common_friends": social.common_friends,
    "shared_contacts": social.shared_contacts,
    "graph_build": graphs.graph_build,
    "graph_degrees": graphs.graph_degrees,
    "graph_max_degrees": graphs.graph_max_degrees,
    "graph_shortest_paths": graphs.graph_shortest_paths,
    "graph_components": graphs.graph_components,
    "identity_resolution": graphs.identity_resolution,
    "reciprocal_follows": graphs.reciprocal_follows,
    "flower_knn_classify": flowers.flower_knn_classify,
    "flower_knn_vote": flowers.flower_knn_vote,
    "flower_kmeans": flowers.flower_kmeans,
    "flower_centroids": flowers.flower_centroids,
    "word_count": text.word_count,
    "clean_word_count": text.clean_word_count,
    "token_positions": text.token_positions,
    "yoy_sales_growth": tables.yoy_sales_growth,
    "salary_range_by_job": tables.salary_range_by_job,
    "date_segments": tables.date_segments,
    "word_count_jdbc_load": databases.word_count_jdbc_load,
    "topic_resume": consumer.topic_resume,
    "hot_words_sliding": streams.hot_words_sliding,
    "running_word_totals": streams.running_word_totals,
    "marked_log_reformat": streams.marked_log_reformat,
    "access_log_publish": streams.access_log_publish,
    "running_word_count_per_record": streams.running_word_count_per_record,
    "telemetry_positions_jdbc": streams.telemetry_positions_jdbc,
    "ad_daily_report": ads.ad_daily_report,
    "ad_user_retention": ads.ad_user_retention,
    "cdn_traffic_daily": cdn.cdn_traffic_daily,
    "web_sessions": weblog.web_sessions,
    "influence_rank": graphs.influence_rank,
    "follow_suggestions": graphs.follow_suggestions,
    "requests_by_city_stream": streams.running_requests_by_city,
    "requests_by_city_daily": searches.requests_by_city_daily,
    "hot_words_sliding_watermarked": searches.hot_words_sliding_watermarked,
    "vehicle_latest_positions": vehicles.vehicle_latest_positions,
    "vehicle_daily_report": vehicles.vehicle_daily_report,
    "topic_batch_counts_bounded": streams.topic_batch_counts_bounded,
}


def parse_value(text: str):
    """A parameter's text as an int, a float, a JSON list or object, or unchanged."""
    for kind in (json.loads,) if text.startswith(("[", "{")) else (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="tallyflow", description="Run one tallyflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="overwrite")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    unknown = [k for k in params if k not in accepted]
    if unknown:
        parser.error(f"{args.job} takes no parameter {unknown}")
    spark = build_session(f"tallyflow-{args.job}")
    result = job(spark, args.data, **{k: parse_value(v) for k, v in params.items()})
    result.write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
