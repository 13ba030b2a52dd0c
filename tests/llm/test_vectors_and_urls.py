import numpy as np

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.embedding_dedup import near_duplicate_vectors
from ledgerflow.llm.url_templates import Rule, judge_urls
from ledgerflow.llm.vantage_trees import nearest

KIND = "vec_id long, embedding array<float>, label int, id int"


def vectors(spark):
    """Random vectors with near copies and ties, and rows that can't be compared."""
    random = np.random.default_rng(5)
    points = random.normal(size=(300, 8))
    points[100:140] = points[100] + random.normal(size=(40, 8)) * 0.05
    points[200:210] = points[200]
    rows = [(i, p.astype(np.float32).tolist(), i % 3 if i < 100 else 1, 0) for i, p in enumerate(points)]
    odd = [(900, None, 1, 0), (901, [0.0] * 8, 1, 0), (902, [None] + [1.0] * 7, 1, 0), (903, [float("nan")] * 8, 1, 0),
           (904, [1.0], 1, 0), (905, rows[0][1], None, 0), (None, rows[1][1], 1, 0), rows[5]]
    return rows, spark.createDataFrame(rows + odd, KIND)


def test_nearest_is_exact_at_factor_one(spark):
    rows, table = vectors(spark)
    ids = np.array([r[0] for r in rows] + [905])
    points = np.array([r[1] for r in rows] + [rows[0][1]], dtype=np.float64)
    want, hits = {}, 0
    for q in ids[ids % 20 == 0]:
        score = points @ points[ids == q][0]
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != q][:20]
        want[q] = [int(ids[i]) for i in order]
    for relax in (1.0, 1.5):
        found = nearest(table, "vec_id", "embedding", "id % 20 = 0", relax=relax, shard_rows=100, query_rows=7).collect()
        got = {}
        for r in sorted(found, key=lambda r: r["rank"]):
            got.setdefault(r.query_id, []).append(r.vec_id)
        hits = sum(len({*got[q]} & {*want[q]}) for q in want)
        assert got == want if relax == 1.0 else hits >= 0.9 * 20 * len(want)
    assert nearest(table.where("vec_id < 5"), "vec_id", "embedding", "id % 20 = 0").count() == 4
    assert nearest(table.where("false"), "vec_id", "embedding", "id % 20 = 0").count() == 0


def test_vector_links_equal_brute_force(spark):
    rows, table = vectors(spark)
    points = np.array([r[1] for r in rows], dtype=np.float64)
    points /= np.linalg.norm(points, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, 10_000).min(axis=1))
    found = near_duplicate_vectors(table, "vec_id", "embedding", "label", cell_rows=60, block_rows=25, margin=1.0).collect()
    assert len(found) == 306
    for r in found:
        want = (int(linked[r.id].sum()), int(group[r.id])) if r.id < 300 else (0, r.id)
        assert (r.n_links, r.component, r.kept) == (*want, r.id == want[1])
    assert near_duplicate_vectors(table.where("false"), "vec_id", "embedding", "label").count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)] + [(200, i) for i in range(201, 260)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90, **{i: 200 for i in range(201, 260)}}


def test_rules_win_and_templates_learn(spark):
    urls = ["http://A.Example.com/en/1", "https://www.example.com/en/2", "http://x.net/fr/3?q", "http://x.net/de/3", None, "no url",
            "http://com", "http://y.org/bad/1", "ftp://notcom/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = {r.page_id: r for r in judge_urls(pages, "page_id").collect()}
    assert [(out[i].host, out[i].path, out[i].rule, out[i].verdict) for i in range(9)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("x.net", "/fr/3", "net/fr/", "block"), ("x.net", "/de/3", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("com", "", None, "allow"), ("y.org", "/bad/1", None, "allow"), ("notcom", "/en/", None, "allow")]
    ads = spark.createDataFrame([(i, f"http://h.org/{'a' if i % 2 else 'b'}/item{i}") for i in range(80)], "page_id long, url string")
    rules = tuple(Rule("block", "h.org", f"/a/item{i}") for i in range(1, 50, 2))
    learned = {r.page_id: r.verdict for r in judge_urls(ads, "page_id", rules=rules).collect()}
    assert learned[79] == "block" and learned[78] == "allow" and len(learned) == 80
    assert judge_urls(pages.where("false"), "page_id").count() == 0


def test_unlabelled_sections_of_a_wide_site_stay_allowed(spark):
    names = [a + b for a in "abcde" for b in "vwxyz"]
    urls = [f"http://w.net/{section}/{name}" for section in ["es", "fr", *names] for name in names]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, "page_id").collect()
    assert {r.path.split("/")[1] for r in found if r.verdict == "block"} == {"es", "fr"} and len(found) == len(urls)
    rules = tuple(Rule("block" if name < "c" else "allow", "w.net", f"/{name}/") for name in names[:20])
    templates = {r.path.split("/")[1]: r.template.split("/")[1] for r in judge_urls(pages, "page_id", rules=rules).collect()}
    assert {templates[n] for n in names[:10]} == {"*10"} and {templates[n] for n in names[10:20]} == {"*0"}
    assert {templates[n] for n in ["es", "fr", *names[20:]]} == {"?"}
