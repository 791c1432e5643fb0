"""Corpus operators against brute force, public tokenizers and round trips.

All texts, addresses and numbers here are made up for the tests.
"""

import base64
import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from jobscope.llm import balanced_shards, byte_pair, decontamination, language_id, personal_data
from jobscope.llm import phrase_fingerprints, shingle_join, token_counts, url_filter, warc_archives

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")

ODD = [None, "", " ", "\n\t ", "a", "a", "don't  stop \x1c now\n\n", "é" * 50, "x" * 40_000, "no spaces" * 5_000, "１２ three <|endoftext|> 😀 ", "a b c d", "a b c d e"]


def docs(spark, texts):
    """Texts as documents, with an extra column whose name operators use themselves."""
    rows = [(i, t, "en", "src", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, node string")


@needs_tokenizers
def test_byte_pairs_equal_the_library(spark):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=byte_pair.load_ranks(path), special_tokens={})
    encoded = byte_pair.encode_texts(docs(spark, ODD), path)
    for row in encoded.collect():
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == library.encode_ordinary(ODD[row.doc_id] or "")
    for row in byte_pair.decode_ids(encoded, path).collect():
        assert bytes(row.decoded).decode() == (ODD[row.doc_id] or "")
    assert byte_pair.encode_texts(docs(spark, []), path).count() == 0


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs(spark, ODD), path).collect():
        assert row.n_tokens == len(library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids), row.doc_id


def word_sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        yield {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_shingle_join_equals_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(12):  # groups of near copies, some edited too much
        base = [rng.choice(words) for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy))
    sets = list(word_sets(texts))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = shingle_join.link_components(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert shingle_join.link_components(docs(spark, [])).count() == 0


def test_large_families_below_the_limit_make_few_rows(spark, monkeypatch):
    """Texts that share 70 % of their shingles, and a chain of links through them."""
    made = []
    joined = shingle_join._open_links
    monkeypatch.setattr(shingle_join, "_open_links", lambda rows, sets: made.append(joined(rows, sets)) or made[-1])
    monkeypatch.setattr(shingle_join, "LISTED_AT_ONCE", 50)
    common = [f"c{i}" for i in range(80)]
    texts = [" ".join([*common, *(f"own{n}x{i}" for i in range(15))]) for n in range(250)]
    for n in range(0, 250, 5):  # each a near copy of one text of the family
        texts.append(" ".join([*texts[n].split()[:-3], "a", "b", f"e{n}"]))
    found = {r.doc_id: r.component_id for r in shingle_join.link_components(docs(spark, texts)).collect()}
    assert found == {i: i if i < 250 else 5 * (i - 250) for i in range(300)}
    assert made[0].count() <= len(texts)


def test_repeated_rows_and_keys_are_linked_once(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other, alone = " ".join(words), " ".join([*words[:-1], "x"]), " ".join(words[::-1]), "resembles nothing else in here at all"
    rows = [(1, text), (1, text), (2, near), (2, near), (3, other), (3, alone), (0, other), (4, None), (4, None), (None, alone)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.link_components(table.where("doc_id is not null")).collect())
    assert found == [(0, 56, 0), (1, 56, 1), (1, 56, 1), (2, 56, 1), (2, 56, 1), (3, 3, 3), (3, 56, 0), (4, 0, 4), (4, 0, 4)]
    kept = sorted(map(tuple, shingle_join.keep_one_per_component(table).collect()), key=str)
    assert kept == sorted([(0, other), (1, text), (3, alone), (4, None), (4, None), (None, alone)], key=str)


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "payload " * 200
    pages = [(1, "https://a.example/x y", long), (2, None, long), (3, "", None), (4, "u", "short"), (5, "u", "short"), (6, "é", long), (7, "é", "\r\n\r\né")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    read = {r.page_id: r for r in warc_archives.read_packages(warc_archives.write_packages(table, scratch)).collect()}
    assert len(read) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), read[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 6) if page_id in (1, 2) else ("response", None))
        assert row.payload is None if page_id in (1, 2) else bytes(row.payload) == payload


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(500)]
    items = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(20)] + [None, "", "too short"]
    other = " ".join(rng.choice(words) for _ in range(300))
    edited = items[1].split()
    edited[3] = "changed"
    texts = [*ODD, f"{other} {items[0].upper()}! {other}", " ".join(edited), " ".join(items[2].split()[:20]), other, f"{items[3]}. {items[4]}"]
    n = len(ODD)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs(spark, texts), benchmark).collect()}
    assert set(found) == {(n, 0), (n + 1, 1), (n + 4, 3), (n + 4, 4)}
    assert found[n, 0].first_word == 300 and found[n, 0].similarity == pytest.approx(1)

    twice = spark.createDataFrame([(1, items[0]), (1, other), (1, items[0]), (None, items[1])], "doc_id bigint, text string")
    again = spark.createDataFrame([(7, items[0]), (7, items[5]), (7, items[0])], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(twice, again).collect()] == [(1, 7)]
    assert decontamination.drop_leaking(twice, again).collect() == [(None, items[1])]
    assert decontamination.find_leaks(twice, again.limit(0)).count() == 0


def test_leaks_without_their_beginning_are_found(spark):
    rng = random.Random(8)
    stock = [f"stock{i}" for i in range(20)]
    items = [[f"item{n}word{i}" for i in range(54)] for n in range(60)] + [[*stock, *(f"item{n}word{i}" for i in range(24))] for n in range(60, 100)]
    # The first group keeps 40 of 50 shingles, the second all but the phrase that its items repeat.
    texts = [" ".join([*(f"other{rng.randrange(10**6)}" for _ in range(30)), *item[10 if n < 60 else 20 :]]) for n, item in enumerate(items)]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs(spark, texts), benchmark).collect()}
    assert found == {(n, n) for n in range(len(items))}


def test_disguised_personal_data(spark):
    texts = [
        *ODD,
        "write to jo.doe@mail.example.org or 10.0.0.255 not 10.0.0.256",
        "card 4111 1111 1111 1111, call +49 (0)30 1234567",
        "mail jo at mail dot example dot org now",
        "card four one one one one one one one one one one one one one one one",
        "meet at noon. dot the i; look at example.com",
    ]
    n = len(ODD)
    spans = {r.doc_id: r for r in personal_data.personal_data_spans(docs(spark, texts)).collect()}
    found = {i: [texts[i][int(a) : int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)] for i, r in spans.items()}
    assert not any(found[i] for i in [*range(n), n + 4])
    assert found[n] == ["jo.doe@mail.example.org", "10.0.0.255"]
    assert found[n + 1] == ["4111 1111 1111 1111", "+49 (0)30 1234567"]
    assert found[n + 2] == ["jo at mail dot example dot org"] and not spans[n + 2].plain_spans
    assert found[n + 3] == [texts[n + 3][5:]]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs(spark, texts)).collect()}
    assert masked[n + 2] == "mail <email> now" and masked[0] is None and masked[n + 4] == texts[n + 4]


def test_partly_disguised_personal_data(spark):
    # Made-up addresses; the first has a Cyrillic letter in its name.
    disguised = ["j\u043ehn.smith@example.com", "jo@mail.example dot org", "10[.]0[.]0[.]5", "10 dot 0 dot 0 dot 5", "10.0(dot)0.5"]
    plain = ["hn.smith@example.com", "jo@mail.example", None, None, None]
    texts = [f"see {d}, then go" for d in disguised] + ["see jo@mail.example.org\u2019s page, 3 dot 5 and 10.0.0.5"]
    spans = {r.doc_id: r for r in personal_data.personal_data_spans(docs(spark, texts)).collect()}
    for i, (whole, part) in enumerate(zip(disguised, plain)):
        listed = lambda column: [texts[i][int(a) : int(b)] for _, a, b in (s.split(":") for s in column.split(",") if s)]
        assert listed(spans[i].plain_spans) == ([part] if part else [])
        assert sorted(listed(spans[i].spans)) == sorted({whole, part} - {None})
    assert spans[5].spans == spans[5].plain_spans and spans[5].spans.count(":") == 4
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs(spark, texts)).collect()}
    assert [masked[i] for i in range(5)] == ["see <email>, then go"] * 2 + ["see <ip>, then go"] * 3


def test_url_rules_and_models(spark):
    urls = [None, "", "nourl", "https://Sub.Good.org/a?b", "https://x.example.org/es/1", "http://notorg/"]
    urls += [f"https://site.org/news/{i}" for i in range(60)] + [f"https://shop.com/de/casino-{i}" for i in range(60)]
    urls += ["https://a.net/news/5", "https://a.net/casino-5"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(table, url_filter.CRAWL_RULES).collect()}
    assert len(found) == len(urls)
    assert (found[3].host, found[3].path, found[3].rule, found[3].verdict) == ("sub.good.org", "/a", "org/", "allow")
    assert (found[4].rule, found[4].verdict) == ("example.org/es/", "block")
    assert found[5].rule is None and (found[0].host, found[2].path) == ("", "")
    assert (found[len(urls) - 2].verdict, found[len(urls) - 1].verdict) == ("allow", "block")


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(5)
    texts = [*ODD[:8], *("x" * rng.randrange(1, 900) for _ in range(400)), *["same"] * 30]
    rows = balanced_shards.shard_documents(docs(spark, texts), 4).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 and sum(sizes) == sum(len((t or "").encode()) + 1 for t in texts)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if texts[r.doc_id] == "same"}) == 1
    assert balanced_shards.shard_documents(docs(spark, [])).count() == 0


@pytest.mark.parametrize("copies,others", [(10_001, 0), (6_000, 4_001), (401, 1)])
def test_large_groups_of_copies_are_cut_evenly(spark, copies, others):
    texts = ["some copied text"] * copies + [f"another text {i:04}" for i in range(others)]
    rows = balanced_shards.shard_documents(docs(spark, texts), 16).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(16)]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= max(r.size for r in rows)


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and to that with this from have was".split(), "de": "der die und das nicht mit ist von auf eine".split()}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang) for i, lang in enumerate(["en", "de"] * 100)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_text_model(table.where("doc_id < 150"))
    found = language_id.identify_languages(table.where("doc_id >= 150"), model).collect()
    assert all(r.language == r.lang for r in found)
    odd = {r.doc_id: r for r in language_id.identify_languages(docs(spark, ODD), model, declared="lang", address="source").collect()}
    assert len(odd) == len(ODD) and odd[0].language == odd[1].language == "und"
    clashing = table.selectExpr("*", "'x' as source", "'y' as language", "2 as document").union(spark.createDataFrame([(200, None, "en", "x", "y", 2)], "a int, b string, c string, d string, e string, f int"))
    kept = language_id.keep_known_languages(clashing)
    assert kept.columns == clashing.columns and kept.count() == 200 and {r.language for r in kept.collect()} == {"y"}


def test_all_evidence_tells_languages_from_random_text(spark):
    words = {"en": "the of and to that with this from have was".split(), "de": "der die und das nicht mit ist von auf eine".split()}
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(12)), lang, "host") for i, lang in enumerate(["en", "de"] * 100)]
    # Made-up card number and key around a little prose.
    rows.append((200, "4111111111111111 with 5500005555555559 token = \"0123456789abcdef0123456789abcdef01234567\" that was this", "en", "host"))
    rows += [(201, "4111 1111 1111 1111", "en", "host"), (202, "qxzjkvqqxjz " * 20, "en", "host")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    model = language_id.fit_text_model(table.where("doc_id < 200"))
    found = {r.doc_id: r.language for r in language_id.identify_languages(table, model, declared="lang", address="source").collect()}
    assert [found[i] for i in (200, 201, 202)] == ["en", "und", "und"]
    assert all(found[r[0]] == r[2] for r in rows[:200])

    # The text alone speaks slightly against every language: what is declared decides, or the host.
    unsure = language_id.TextModel(("de", "en"), model.weights * 0 - 0.1)
    short = spark.createDataFrame([(1, "oh", "en"), (2, "oh", None)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.language for r in language_id.identify_languages(short, unsure, declared="lang").collect()}
    assert found == {1: "en", 2: "und"}
    hosts = [(i, "oh", lang, host) for i, (lang, host) in enumerate([("en", "a.example"), ("de", "b.example")] * 100 + [(None, "b.example")])]
    hosts = spark.createDataFrame(hosts, "doc_id bigint, text string, lang string, source string")
    found = {r.doc_id: r.language for r in language_id.identify_languages(hosts, unsure, declared="lang", address="source").collect()}
    assert found[200] == "de"


def test_tables_without_labels_or_rows(spark):
    unlabelled = docs(spark, ["some text", None, ""]).withColumn("lang", F.lit(None).cast("string"))
    for table in (unlabelled, docs(spark, [])):
        model = language_id.fit_text_model(table)
        found = language_id.identify_languages(table, model, declared="lang", address="source").collect()
        assert model.languages == () and [(r.language, r.confidence) for r in found] == [("und", 0.0)] * table.count()
        assert language_id.keep_known_languages(table).collect() == table.collect()


def test_rare_languages_stay_in_the_model(spark):
    rows = [(i, "the of and to that with this from", "en") for i in range(2000)] + [(2000, "και το να είναι με την από", "el")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_text_model(table, most=20)
    assert model.languages == ("el", "en")
    found = language_id.identify_languages(table.where("doc_id >= 1999"), model, declared="lang").collect()
    assert all(r.language == r.lang for r in found)


def test_fingerprints(spark):
    rng = random.Random(7)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000))
    a, moved, other = phrase_fingerprints.signatures([text, "shifted by this " + text, text[::-1]])
    likeness = lambda x, y: phrase_fingerprints.likeness(x[None], y[None])[0]
    assert likeness(a, moved) > 0.9 and likeness(a, other) < 0.2
    texts = [*ODD, text, text]
    rows = {r.doc_id: r for r in phrase_fingerprints.edit_stability(docs(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[4].fingerprint == rows[5].fingerprint
    for i, t in enumerate(texts):
        t, following = t or "", texts[i - 1] or ""
        half = len(t) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((t[: len(t) - half] + following[:half]).encode()).hexdigest()
    assert base64.b16decode(rows[0].fingerprint.upper()) == bytes(2 * phrase_fingerprints.BINS)
