"""URL filter, web archives and repeated lines."""

import hashlib
import itertools
import random

from made_up_corpus import SCHEMA, documents, prose

from kestrel.llm import warc_archive
from kestrel.llm.line_dedup import chunk_bounds, chunk_hashes, line_cuts, remove_repeated_chunks
from kestrel.llm.url_filter import UrlRule, filter_urls
from kestrel.llm.warc_archive import find_captures, read_archives, write_archives
from kestrel.session import new_run_dir

URLS = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://a.Example.NET/fr/1?x=/en/": ("a.example.net", "/fr/1", "net/", "block"),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "https://x.org/fr/a#b": ("x.org", "/fr/a", "org/fr/", "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net:80/x": ("example.net:80", "/x", None, "allow"),
    "http://the.casino-win.example.org/a": ("the.casino-win.example.org", "/a", None, "block"),
    "http://casinos.example.org/casino": ("casinos.example.org", "/casino", None, "allow"),
    "no url": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "a\nhttp://b.net/\n?q": ("b.net", "/\n", "net/", "block"),
    None: ("", "", None, "allow"),
}


def test_url_verdicts(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (0, next(iter(URLS)))], "page_id bigint, url string")
    got = filter_urls(pages).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        assert tuple(r[1:5]) == list(URLS.values())[r.page_id], r
    assert filter_urls(pages.limit(0)).count() == 0


def test_rules_without_tokens_run_on_every_url(spark):
    pages = spark.createDataFrame([(1, "http://x.org/aaaa"), (2, "http://x.org/b")], "page_id bigint, url string")
    got = filter_urls(pages, [UrlRule("run of a", "block", "a{4}")])
    assert {(r.page_id, r.verdict, r.pattern) for r in got.collect()} == {(1, "block", "run of a"), (2, "allow", None)}


def test_archives_round_trip_and_point_lookups(spark, monkeypatch):
    monkeypatch.setattr(warc_archive, "BLOCK", 3)
    big, small = "ä" * 600, "same"
    pages = [(i, f"http://h{i % 5}.example.org/{i % 7}", t) for i, t in enumerate([big, small, big, None, "", "z" * 1000, big, small] * 6)]
    pages += [(900, None, "no url"), (901, "http://h1.example.org/1", "a\r\n\r\nb"), (902, "http://ü.org/\r\nX: y", "x")]
    pages.insert(0, (None, "http://h1.example.org/1", big))
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder = new_run_dir(spark, "archive-test")
    catalogue = write_archives(df, folder)
    got = {r.page_id: tuple(r[1:]) for r in read_archives(catalogue, folder).collect()}
    last = {t: i for i, _, t in pages}
    want = {}
    for i, _, t in pages:
        data = (t or "").encode()
        of = last[t] if len(data) >= 1000 and last[t] != i else None
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), "response" if of is None else "revisit", of)
    assert got == want
    asked = df.filter("page_id in (1, 5, 901)").select("url").union(spark.createDataFrame([("http://nowhere.org/",), (None,)], "url string"))
    found = {(r.url, r.page_id, None if r.payload is None else bytes(r.payload)) for r in find_captures(asked, catalogue, folder).collect()}
    wanted = {r.url for r in asked.collect()}
    assert found == {(u, i, None if want[i][2] == "revisit" else (t or "").encode()) for i, u, t in pages
                     if u is not None and u in wanted}


def test_archive_of_no_pages(spark):
    folder = new_run_dir(spark, "archive-test")
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archives(write_archives(none, folder), folder).count() == 0


def _lines(text):
    data = (text or "").encode()
    return [data[a:b] for a, b in itertools.pairwise(line_cuts(data).tolist())]


def _hashes(text):
    data = text.encode()
    cuts = line_cuts(data)
    return [tuple(h) for h in chunk_hashes(data, cuts, *chunk_bounds(data, cuts, 20)).tolist()]


def test_lines_join_to_the_text_and_chunks_shift_with_it():
    for row in documents():
        assert b"".join(_lines(row[1])) == (row[1] or "").encode()
    body = "\n".join(f"line {i * i}" for i in range(60))
    found = _hashes(body)
    assert len(found) == len(set(found)) == 51
    assert set(found) <= set(_hashes("something else\nin front\nof it\n" + body + "\nand after"))


def _without_repeats(texts, least_words=20):
    """The same, by comparing all runs of lines: texts by id to what stays of them."""
    seen, kept = set(), {}
    for i in sorted(texts):
        lines = _lines(texts[i])
        plain, gone = [line.rstrip() for line in lines], set()
        words = [0, *itertools.accumulate(len(line.split()) for line in lines)]
        for a, b in itertools.combinations(range(len(lines) + 1), 2):
            if words[b] - words[a] >= least_words:
                run = tuple(plain[a:b])
                gone.update(range(a, b) if run in seen else ())
                seen.add(run)
        kept[i] = None if texts[i] is None else b"".join(line for n, line in enumerate(lines) if n not in gone).decode()
    return kept


def test_repeated_passages_go_but_for_the_first(spark):
    body = "\n".join(f"line {i * i}" for i in range(40))
    # One long line of eight sentences, inside other text.
    passage = " ".join(f"Sentence {i} has the words {i * i} and {i * 7}." for i in range(8))
    rows = [*documents(), (300, body, "en", "a", 1), (301, "intro\n" + body + "\noutro", "en", "a", 2), (302, body, "en", "b", 3),
            (303, "Some start. " + passage + " An end.", "en", "b", 3), (304, "Another\n" + passage + "\nand more", "en", "b", 3),
            (305, "Yes. No. Thank you. What follows differs.", "en", "b", 3), (306, "Yes. No. Thank you. It does indeed.", "en", "b", 3),
            (307, (body + "\n") * 3, "en", "b", 3), (308, "same\n" * 50, "en", "b", 3)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "_key").withColumnRenamed("source", "_gone")
    result = remove_repeated_chunks(docs)
    assert result.columns == docs.columns
    got = sorted((r.doc_id, r.text) for r in result.collect())
    want = _without_repeats({r[0]: r[1] for r in rows})
    assert got == sorted((r[0], want[r[0]]) for r in rows)
    got = dict(got)
    assert got[300] == body and got[301] == "intro\noutro" and got[302] == ""
    assert passage in got[303] and len(got[304].split()) < 15
    assert got[306] == "Yes. No. Thank you. It does indeed."


def test_short_passages_inside_different_texts_go(spark):
    # Made-up passages of 54 to 60 words in 1 to 6 sentences, each inside two texts that share nothing else.
    rng = random.Random(1)
    rows, passages = [], []
    for i in range(60):
        n = i % 6 + 1
        passages.append(" ".join(prose(rng, 60 // n).replace("\n", " ") + f" {i}." for _ in range(n)))
        rows += [(k, f"{prose(rng, 30)} {k}. {passages[i]} {prose(rng, 30)} {k}.") for k in (i, 100 + i)]
    got = dict(remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    for i, passage in enumerate(passages):
        assert got[i] == dict(rows)[i]
        assert got[100 + i] == dict(rows)[100 + i].replace(passage + " ", "")


def test_different_passages_with_one_hash_stay(spark):
    # Made-up texts: two lines in an order, and its opposite, for which sums of powers modulo 2^64 are equal.
    order = [i.bit_count() % 2 for i in range(2048)]
    one, other = ("\n".join("ab"[i ^ flip] for i in order) for flip in (0, 1))
    data = [(text.encode(), line_cuts(text.encode())) for text in (one, other)]
    assert len({chunk_hashes(*d, *chunk_bounds(*d, 2048)).tobytes() for d in data}) == 1
    docs = spark.createDataFrame(enumerate([one, other, other, one]), "doc_id bigint, text string")
    got = dict(remove_repeated_chunks(docs, least_words=2048).collect())
    assert got == {0: one, 1: other, 2: "", 3: ""}
