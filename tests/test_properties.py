"""Properties of the ordered operators on small generated topics (made-up
ids and values): results match a direct sequential model whatever the chunk
width, copies count once, null keys never match."""

from hypothesis import HealthCheck, given, settings, strategies as st

from ledgerflow.operators import enrich, prefix
from ledgerflow.schemas import CUSTOMER_ATTRIBUTES, ENRICHED_COLUMNS

KEYS = st.sampled_from(["C1", "C2", "c1", "C1 ", None])


@st.composite
def topics(draw):
    n = draw(st.integers(1, 40))
    seqs = draw(st.lists(st.integers(0, 400), min_size=n, max_size=n, unique=True))
    sides = draw(st.lists(st.booleans(), min_size=n, max_size=n))
    keys = draw(st.lists(KEYS, min_size=n, max_size=n))
    txns, custs = [], []
    for s, is_txn, k in zip(seqs, sides, keys):
        if is_txn:
            txns.append((s, f"T{s}", k))
        elif k is not None:
            custs.append((s, k, f"name{s}"))
    copies = draw(st.lists(st.integers(0, max(len(txns) - 1, 0)), max_size=5)) if txns else []
    txns += [txns[i] for i in copies]
    return txns, custs, draw(st.sampled_from([1, 7, 50, 1000]))


def _frames(spark, txns, custs):
    t = spark.createDataFrame(txns, "seq long, transaction_id string, customer_id string")
    for c in ["account_id", "type", "operation", "k_symbol"]:
        t = t.withColumn(c, t["transaction_id"])
    t = t.withColumn("event_time", t["seq"].cast("timestamp")).withColumn("amount", t["seq"].cast("double")) \
        .withColumn("balance", t["seq"].cast("double"))
    c = spark.createDataFrame(custs, "seq long, customer_id string, full_name string")
    for a in CUSTOMER_ATTRIBUTES:
        if a != "full_name":
            c = c.withColumn(a, c["full_name"])
    return t, c


def _model(txns, custs, keep=None):
    events = sorted({(s, 1, k, tid) for s, tid, k in txns} | {(s, 0, k, n) for s, k, n in custs})
    current, held, out = {}, {}, []
    for s, side, k, payload in events:
        if side == 0:
            if k not in current and held.get(k):
                out += [(h, s, "replayed") for h in held.pop(k)]
            current[k] = s
        elif k is not None and k in current:
            out.append((s, current[k], "matched"))
        else:
            out.append((s, None, "missing"))
            if keep == "last" and k is not None:
                held[k] = [s]
            elif keep == "all" and k is not None:
                held.setdefault(k, []).append(s)
    return sorted(out, key=lambda r: (r[0], r[2]))


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(topics())
def test_running_count_matches_model(spark, data):
    txns, _, width = data
    t, _ = _frames(spark, txns, [])
    got = sorted((r.seq, r.running_count) for r in prefix.running_count(t, ["customer_id"], chunk=width).collect())
    seen, want = {}, []
    for s, _, k in sorted(set(txns)):
        if k is not None:
            seen[k] = seen.get(k, 0) + 1
            want.append((s, seen[k]))
    assert got == sorted(want)


@SETTINGS
@given(topics())
def test_enrichment_matches_model(spark, data):
    txns, custs, width = data
    t, c = _frames(spark, txns, custs)
    got = sorted(((r.seq, r.customer_seq, r.status) for r in enrich.enrich(t, c, chunk=width).collect()),
                 key=lambda r: (r[0], r[2]))
    assert got == _model(txns, custs)


@SETTINGS
@given(topics(), st.sampled_from([("last", True), ("all", False)]))
def test_buffered_enrichment_matches_model(spark, data, mode):
    txns, custs, width = data
    keep, emit = mode
    t, c = _frames(spark, txns, custs)
    rows = enrich.enrich_buffered(t, c, keep=keep, emit_unmatched=emit, chunk=width).select(*ENRICHED_COLUMNS)
    got = sorted(((r.seq, r.customer_seq, r.status) for r in rows.collect()), key=lambda r: (r[0], r[2]))
    want = [r for r in _model(txns, custs, keep) if emit or r[2] != "missing"]
    assert got == sorted(want, key=lambda r: (r[0], r[2]))
