"""Chat formatting, mixing, neighbours, page text and archives on small made-up rows."""

from __future__ import annotations

import gzip
import re
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyline.llm import chat, html_text, mixing, neighbours, warc


def test_chats_keep_the_longest_log(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 3)
    # Conversations made up for the test: 1 and 2 begin 3, 4 equals 3, 5 differs in a role, 6 is long.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for t in range(n)]
    rows += [(5, 0, "system", "hi"), (5, 0, "system", "hi"), (7, None, "user", "odd")]
    rows += [(6, t, "user", str(t)) for t in range(8)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(4)
    got = {}
    for r in chat.format_chats(frame, "[", "]").orderBy("conv_id", "part").collect():
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got == {
        3: "[user\nhi][assistant\nhello][user\n][unknown\nbye]", 5: "[system\nhi]", 7: "[user\nodd]",
        6: "".join(f"[user\n{t}]" for t in range(8)),
    }
    assert chat.format_chats(frame.limit(0)).count() == 0


def test_chats_are_split_by_their_number_of_turns(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 3)
    # Conversations made up for the test: 1 has a turn without a number, 2 crosses a multiple of 3, 3 is long.
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (2, 2, "user", "c"), (2, 3, "user", "d")]
    rows += [(3, t, "user", str(t)) for t in range(10, 17)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {(r.conv_id, r.part, r.n_turns) for r in chat.format_chats(frame).collect()}
    assert got == {(1, 0, 2), (2, 0, 2), (3, 0, 3), (3, 1, 3), (3, 2, 1)}


def test_chats_keep_equal_turns_without_a_number(spark):
    # Conversations made up for the test; the numbered turn of 2 was logged twice.
    rows = [(1, None, "user", "ok"), (1, None, "user", "yes?"), (1, None, "user", "ok"), (2, 0, "user", "hm"), (2, 0, "user", "hm")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text.count("ok"), r.text.count("hm")) for r in chat.format_chats(frame).collect()}
    assert got == {1: (3, 2, 0), 2: (1, 0, 1)}


def test_mixing_redistributes_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "x", 100), ("a", "en", "y", 10_000), ("a", "de", "x", 10_000), ("b", "en", "x", 10_000)],
        "domain string, lang string, source string, tokens bigint",
    )
    got = {(r.domain, r.lang, r.source): r.budget for r in mixing.leaf_budgets(leaves, {"b": 3.0}, 4000, 1).collect()}
    assert got == {("a", "en", "x"): 100, ("a", "en", "y"): 400, ("a", "de", "x"): 500, ("b", "en", "x"): 3000}
    got = {(r.domain, r.lang): r.budget for r in mixing.leaf_budgets(leaves.where("source = 'x'"), {"b": 3.0}, 20_050, 1).collect()}
    assert got == pytest.approx({("a", "en"): 100, ("a", "de"): 9950, ("b", "en"): 10_000})
    none = mixing.leaf_budgets(leaves, {"b": 0, "a/en/y": 0}, 1000, 1).collect()
    assert {(r.domain, r.lang, r.source): r.budget for r in none} == {("a", "en", "x"): 100, ("a", "de", "x"): 900}


def test_mixing_takes_whole_documents_up_to_the_share(spark):
    rows = [(k, "w " * (k % 9), "en" if k % 3 else None, f"s{k % 2}", "odd") for k in range(600)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, copies string")
    mixed = mixing.mix(docs, F.lit("d"), budget=1500).collect()
    assert len({r.doc_id for r in mixed}) == len(mixed)
    shares = {}
    for r in mixed:
        leaf = (r.lang, r.source)
        shares[leaf] = shares.get(leaf, 0) + r.tokens * r.copies
    assert len(shares) == 4 and all(375 - 8 <= n <= 375 for n in shares.values())
    more = mixing.mix(docs, F.lit("d"), budget=6000, max_epochs=4).collect()
    assert max(r.copies for r in more) > 1 and 6000 - 4 * 8 <= sum(r.tokens * r.copies for r in more) <= 6000
    assert mixing.mix(docs.limit(0), F.lit("d")).count() == 0


def test_mixing_leaves_out_only_what_the_weights_demand(spark):
    rows = [(k, "w " * (k % 9), "en", f"s{k % 3}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    one = mixing.mix(docs.where("source = 's1'"), F.lit("d"), {"d": 3.0, "d/en": 0.7}).collect()
    assert len(one) == 100 and {r.copies for r in one} == {1}
    tokens = sum(k % 9 for k in range(300))
    mixed = mixing.mix(docs, F.lit("d"), {"d/en/s1": 2.0}).collect()
    assert tokens - 3 * 8 <= sum(r.tokens * r.copies for r in mixed) <= tokens


def test_neighbours_are_exact_at_factor_one(spark):
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=6).tolist()) for k in range(1500)] + [(2000 + k, [1.0] * 6) for k in range(40)]
    odd = [(3000, None), (3001, [0.0] * 6), (3002, [float("nan")] + [1.0] * 5), (3003, [None] * 6), (None, [1.0] * 6), (3004, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    queries = frame.where("vec_id % 100 = 0 or vec_id in (3001, 3004)")
    got = neighbours.nearest(frame, queries, k=7, shard_rows=400, block_rows=6).collect()
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(float)
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        score = data @ data[q]
        order = [i for i in np.lexsort((ids, -np.round(score, 9))) if i != q][:7]
        want |= {(int(ids[q]), r + 1, int(ids[i])) for r, i in enumerate(order)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == want
    for some, asked in ((frame.limit(0), queries), (frame, queries.limit(0)), (frame.where("vec_id = 3001"), queries)):
        assert neighbours.nearest(some, asked, k=7).count() == 0


def test_neighbours_above_factor_one_are_mostly_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    data = np.random.default_rng(8).normal(size=(4000, 3))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, frame.where("vec_id < 100"), k=10, factor=1.5).collect()}
    want = {(q, int(i)) for q in range(100) for i in [i for i in np.argsort(-data @ data[q]) if i != q][:10]}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_equal_vectors_tie_wherever_they_stand():
    rng = np.random.default_rng(3)
    data = rng.normal(size=(200, 64))[rng.integers(0, 200, 3000)]
    ids, shard = np.arange(3000), rng.integers(0, 3, 3000)
    found = pd.concat(
        neighbours.VantageTree(ids[shard == s], data[shard == s], 21).search(ids[:60], data[:60], 20, 1.0) for s in range(3)
    ).sort_values(["score", "vec_id"], ascending=[False, True])
    for q in range(60):
        order = np.lexsort((ids, -(data * data[q]).sum(axis=1)))
        assert found.vec_id[found.query_id == q].tolist()[:20] == order[order != q][:20].tolist()


PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>"
    '<div class="ad">Buy</div><div class="post-{0}"><h1>Head &amp; line</h1><script>var t="</p>";</script>'
    "<p>One<b>two</b>  three<br>four<p>{1}<form>Mail</form><div class='comments'>Reader</div></div><footer>End</footer>"
)


def test_page_text_follows_the_host(spark):
    rows = [(k, f"http://user@h.example:80/{k}", PAGE.replace("{0}", str(k)).replace("{1}", "long text " * 5)) for k in range(5)]
    sparse = PAGE.replace("{0}", "9").replace("{1}", "x").replace("<footer>", "<div>" + "side text " * 40 + "</div><footer>")
    rows += [(9, "http://H.example/9", sparse), (10, None, None), (11, "", "plain &lt;text"), (12, "http://i.example", "")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got[0] == "Head & line Onetwo three four " + " ".join(["long text"] * 5)
    assert got[9] == "Head & line Onetwo three four x"
    assert (got[10], got[11], got[12]) == ("", "plain <text", "")
    assert html_text.main_text(pages.limit(0)).count() == 0


BODY = "<p>" + "long text " * 30 + "</p>"
TEXT = " ".join(["long text"] * 30)
SIDE = "<nav>Menu</nav><div class=sidebar>Side notes</div>"


def _main_text(html: str) -> str:
    page = html_text.parse_page(f"<html><body>{html}<footer>End</footer></body></html>")
    return page.text(page.best)


@pytest.mark.parametrize("wrapper", [
    '<div class="content-sidebar-wrap">{}</div>', '<main class="no-sidebar">{}</main>', "<form action=x>{}</form>",
    '<form><div id="header-fixed"><div class="no-sidebar">{}</div></div></form>',
])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "<div class=post>{}</div>", "{}"])
def test_page_text_survives_wrappers_named_like_furniture(wrapper, inner):
    assert _main_text(wrapper.format(inner.format(BODY) + SIDE)) == TEXT
    assert _main_text(SIDE + wrapper.format(inner.format("<h1>Title</h1>" + BODY))) == f"Title {TEXT}"


def test_page_text_leaves_out_comments_and_teasers_longer_than_the_article():
    talk = "<div class=comments>" + "<article class=comment><p>" + "I think so too. " * 40 + "</p></article></div>"
    cards = "<div class=related>" + "<article><p>Read this as well</p></article>" * 9 + "</div>"
    for tag in ("article", "div"):
        assert _main_text(f"<{tag}>{BODY}</{tag}>{talk}{cards}") == TEXT
        assert _main_text(f"<{tag}>{BODY}{talk}{cards}</{tag}>") == TEXT


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_takes_nested_and_split_articles_whole(tag):
    nested = f"<{tag} class=post><h1>Title</h1><p>Lead</p><div class=body>{BODY}</div></{tag}>"
    split = f"<{tag} class=post><div class=a>{BODY}</div><div class=b>{BODY}</div><section><p>Last words</p></section></{tag}>"
    for page in ("{}", "<div id=page><div class=tagline>Our site</div>{}</div>"):
        assert _main_text(page.format(nested)) == f"Title Lead {TEXT}"
        assert _main_text(page.format(split)) == f"{TEXT} {TEXT} Last words"


@pytest.mark.parametrize("part", [
    'The price was <span class="share-price">42</span> euros.', '<h2 class="header">Results</h2>', "<p class=social-history>He was young.</p>",
    'Type <code class="search-term">x</code>.', '<section id="related-work"><p>Others tried before.</p></section>',
    "<p title=don't>It is quoted.</p>", '<p><a href="x"">It is linked</a> within a longer line of text.</p>', "<header><p>By a reporter</p></header>",
])
def test_page_text_keeps_parts_with_odd_names_and_quotes(part):
    plain = " ".join(re.sub(r"<[^>]*>", "", part).split())
    for box in ("<article>{}</article>", "<div class=post>{}</div>")[: 1 if "<header" in part else 2]:
        assert _main_text(SIDE + box.format(BODY + part + BODY)) == f"{TEXT} {plain} {TEXT}"


@pytest.mark.parametrize("part", [
    "<div class=related-work><a href=x>Another article</a> <a href=y>And another</a></div>", "<div class=share-this><button>Share</button>this page</div>",
    "<div class=comment-list>I think so too</div>", "<div class=cookie-notice>We use cookies</div>", "<aside>Aside</aside>",
])
def test_page_text_leaves_out_furniture_within_the_article(part):
    assert _main_text(SIDE + f"<article>{BODY}{part}{BODY}</article>") == f"{TEXT} {TEXT}"


@pytest.mark.parametrize("odd", ["a <b ", "<div>", "<div class=x>a", "<script ", "<!", "</p>", "<div></p>", "<a title='", "= ", "<p class=", "<div class=comments><article>b"])
def test_long_odd_pages_take_time_in_proportion(odd):
    html, start = odd * (1_000_000 // len(odd)), time.process_time()
    page = html_text.parse_page(html)
    page.text(page.best)
    assert time.process_time() - start < 20  # minutes if the time grew with the square


def test_archive_round_trip(spark, tmp_path):
    rows = [(k, f"http://h/{k}", f"page {k % 4} é" * (k % 4) or None) for k in range(20)] + [(30, "http://h/\r\nX: y", "z"), (None, None, "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    folders = [f"file://{tmp_path}/{n}" for n in ("a", "b")]
    for folder in folders:
        manifest = warc.write_archive(pages, folder, roll_bytes=600)
        assert manifest.count() > 3 and manifest.agg(F.sum("records")).first()[0] == len(rows)
    records = {r.page_id: r for r in warc.read_archive(spark, folders[0], payload=True).collect()}
    for k, _, html in rows[:20]:
        r, data = records[k], (html or "").encode()
        assert (r.payload_bytes, r.record_type, r.refers_to) == (len(data), "revisit" if k > 3 else "response", k % 4 if k > 3 else None)
        assert r.payload is None if k > 3 else bytes(r.payload) == data
    assert records[30].record_type == records[None].record_type == "response"
    assert records[30].url == "http://h/%0D%0AX: y"
    contents = [sorted(gzip.decompress(p.read_bytes()) for p in Path(f[7:]).glob("*.gz")) for f in folders]
    assert contents[0] == contents[1]
    assert not list(tmp_path.glob("*/_temporary-*"))
    whole = warc.write_archive(pages, f"file://{tmp_path}/c", min_bytes=1000)
    assert whole.count() and warc.read_archive(spark, f"file://{tmp_path}/c").where("record_type = 'revisit'").count() == 0
    warc.write_archive(pages.limit(0), f"file://{tmp_path}/d")
    assert warc.read_archive(spark, f"file://{tmp_path}/d").count() == 0


def test_equal_pages_give_equal_archives(spark, tmp_path):
    rows = [(k, f"http://h/{k}", f"page {k % 700} " * 9) for k in range(0, 9000, 3)] + [(3, "http://h/3", "other")] * 2 + [(None, f"u{k}", "x") for k in range(50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for name, parts in (("a", 3), ("b", 11)):
        warc.write_archive(pages.repartition(parts), f"file://{tmp_path}/{name}", roll_bytes=60_000, shard_bytes=30_000)
    files = [{p.name: p.read_bytes() for p in (tmp_path / n).glob("*.gz")} for n in "ab"]
    assert files[0] == files[1] and len(files[0]) > 5
    ids = re.findall(rb"WARC-Record-ID: (.*)\r", b"".join(gzip.decompress(f) for f in files[0].values()))
    assert len(ids) == len(set(ids)) == len(rows)
    whole = re.findall(rb"WARC-Refers-To: (.*)\r", b"".join(gzip.decompress(f) for f in files[0].values()))
    assert whole and set(whole) <= set(ids)
