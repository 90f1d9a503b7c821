"""Operators checked against brute-force versions on small built inputs."""

import random

from pyspark.sql import functions as F

from logbeam.operators.graph import connected_components
from logbeam.operators.numbering import number_rows
from logbeam.plans import activity, breakdowns, records
from tables import event, log_rows, startup, write_tables


def union_find(edges, nodes=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for n in nodes:
        find(n)
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), set()).add(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find_on_random_graphs(spark):
    rng = random.Random(7)
    for nodes, edges_n in ((30, 20), (60, 50), (12, 40)):
        # a long chain makes sure labels travel far
        edges = [(f"n{rng.randrange(nodes):03d}", f"n{rng.randrange(nodes):03d}") for _ in range(edges_n)]
        edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(25)] + [("x", "x"), ("y", None)]
        df = spark.createDataFrame(edges, "src string, dst string")
        got = {r.node: r.label for r in connected_components(df).collect()}
        want = union_find(edges)
        assert got == want


def test_call_graph_components_and_sizes(spark, tmp_path):
    calls = [("1", "2", "t", "0001"), ("2", "3", "t", "0001"), ("4", "5", "t", "0001"), ("6", "6", "t", "0001")]
    base = write_tables(spark, tmp_path, call_records=calls)
    got = {r.number: (r.component, r.size) for r in records.call_graph_components(spark, base).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 2), "5": ("4", 2)}


def test_identity_clusters_join_devices_through_users(spark, tmp_path):
    lines = [startup("m1", "2024-03-15 10:00:00", uid="u1"), event("m2", "2024-03-15 10:00:00", uid="u1"),
             startup("m2", "2024-03-15 11:00:00", uid="u2"), startup("m3", "2024-03-15 10:00:00", uid=""),
             startup("m4", "2024-03-15 10:00:00", uid="u9")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    got = {r.mid: (r.cluster, r.devices, r.users) for r in breakdowns.identity_clusters(spark, base).collect()}
    assert got == {"m1": ("m1", 2, 2), "m2": ("m1", 2, 2), "m3": ("m3", 1, 0), "m4": ("m4", 1, 1)}


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(3)
    data = [(rng.choice([None, 1.5, 2.0, 3.25]), f"u{rng.randrange(50)}", rng.randrange(5)) for _ in range(500)]
    df = spark.createDataFrame(data, "amount double, user string, k int")
    order = [F.col("amount").desc_nulls_last(), F.col("user").asc(), F.col("k").asc()]
    got = [(r.pos, r.amount, r.user, r.k) for r in number_rows(df, order, partitions=7).orderBy("pos").collect()]
    def key(r):
        return (r[0] is None, -(r[0] or 0), r[1], r[2])
    want = [(i + 1, *r) for i, r in enumerate(sorted(data, key=key))]
    assert got == want


def test_approximate_devices_within_five_percent(spark, odd_dir):
    est = {(r.log_date, r.area): r.devices_est for r in activity.approx_dau_by_area(spark, odd_dir).collect()}
    starts = activity.startups(spark, odd_dir)
    exact = {(r.log_date, r.area): r.n for r in
             starts.groupBy("log_date", "area").agg(F.count_distinct("mid").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_device_on_two_systems_counts_under_both(spark, tmp_path):
    lines = [startup("m1", "2024-03-15 10:00:00", os="ios"), startup("m1", "2024-03-15 11:00:00", os="andriod"),
             startup("m2", "2024-03-15 10:00:00", os="ios")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    sw = [(r.mid, list(r.os_names), r.startups) for r in breakdowns.device_os_switches(spark, base).collect()]
    assert sw == [("m1", ["andriod", "ios"], 2)]


def brute_sessions(events_, gap_s=300):
    out = []
    for mid in sorted({m for m, _ in events_}):
        times = sorted(t for m, t in events_ if m == mid)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap_s:
                out.append((mid, start, last + gap_s, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((mid, start, last + gap_s, n))
    return sorted(out)


def test_sessions_across_hour_buckets_match_brute_force(spark):
    from logbeam.plans.events import sessions
    rng = random.Random(11)
    evs = []
    for mid in ("hot", "a", "b"):
        t = 3600 * 5 - 200
        for _ in range(400 if mid == "hot" else 40):
            t += rng.choice([1, 30, 299, 300, 301, 600, 3599])
            evs.append((mid, t))
    evs += [("a", evs[-1][1])]  # a repeated event time
    df = spark.createDataFrame(evs, "mid string, s long").select("mid", F.timestamp_seconds("s").alias("ts"))
    got = sorted((r.mid, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.events)
                 for r in sessions(df, bucket_ms=600_000).collect())
    assert got == brute_sessions(evs)


def test_number_rows_spreads_a_hot_key(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3 == 0).cast("int").alias("hot"), F.col("id"))
    out = number_rows(df.select(F.lit(1).alias("k"), "id"), [F.col("k")], partitions=6)
    parts = out.groupBy(F.spark_partition_id()).count().count()
    assert sorted(r.pos for r in out.collect()) == list(range(1, 3001)) and parts > 1


def test_running_os_share_history(spark, tmp_path):
    lines = [startup("m1", "2024-03-15 10:10:00", os="ios"), startup("m2", "2024-03-15 10:20:00", os="andriod"),
             startup("m3", "2024-03-15 12:00:00", os="andriod"), startup("m4", "2024-03-15 12:30:00", os="andriod",
                                                                         area="hubei")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    hist = breakdowns.running_os_share(activity.startups(spark, base)).orderBy("as_of").collect()
    assert [(r.as_of.hour, r.records, r.os_records, round(r.share, 3)) for r in hist] == [
        (11, 2, 1, 0.5), (13, 3, 1, 0.333)]


def test_graph_queries_on_stored_tables_match_union_find(spark, odd_dir):
    from oracle import duckdb_rows
    from logbeam.plans.sqlparts import with_app_lines
    _, calls = duckdb_rows(odd_dir, "SELECT call1, call2 FROM call_records")
    want = union_find(calls)
    sizes = {}
    for n, root in want.items():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r.number: (r.component, r.size) for r in records.call_graph_components(spark, odd_dir).collect()}
    assert got == {n: (root, sizes[root]) for n, root in want.items()}

    _, pairs = duckdb_rows(odd_dir, with_app_lines("""
        SELECT DISTINCT mid, uid FROM app_lines
        WHERE parsed AND log_type IN ('startup', 'event') AND mid IS NOT NULL AND mid <> ''"""))
    edges = [("m:" + m, "u:" + u) for m, u in pairs if u]
    labels = union_find(edges, ["m:" + m for m, _ in pairs])
    members = {}
    for node, root in labels.items():
        members.setdefault(root, []).append(node)
    expect = {}
    for nodes in members.values():
        mids = sorted(n[2:] for n in nodes if n.startswith("m:"))
        users = sum(1 for n in nodes if n.startswith("u:"))
        for m in mids:
            expect[m] = (mids[0], len(mids), users)
    got = {r.mid: (r.cluster, r.devices, r.users) for r in breakdowns.identity_clusters(spark, odd_dir).collect()}
    assert got == expect
