"""The operators on text against plain-Python versions, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ludica.llm import bpe, exact_dedup, jaccard, language, line_dedup, packing, secret_scan, substrings, syncmers
from ludica.llm.ranges import range_number

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def odd_texts(seed=1, copies=60):
    """Random prose with near copies, shared passages, nulls, blanks, one long word and one long text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéÉßЖ漢", k=draw.randint(1, 7))) for _ in range(150)]
    prose = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    base, passage = prose(60), " ".join(prose(20))
    texts = [None, "", " \n\t", "One", "one", "a b c", "A  b\nc", "x" * 5000, " ".join(prose(6000)), "   "]
    for _ in range(copies):
        near = list(base)
        for _ in range(draw.randint(0, 3)):
            near[draw.randrange(len(near))] = draw.choice(vocabulary)
        texts += [" ".join(near), " ".join(prose(30)) + "\n" + passage + "\n" + " ".join(prose(12))]
    return texts + texts[10:16]


def test_linked_components_equal_brute_force(documents):
    texts = odd_texts()
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").translate(LOWER))
        sets.append({tuple(words[n:n + 4]) for n in range(max(len(words) - 3, 1))} if words else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    for block in (1000, 7):  # one block for a cluster, and many
        got = jaccard.link(documents(texts), size=4, percent=85, block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
            n: (len(sets[n]), component[n]) for n in range(len(texts))}


def test_units_of_a_large_cluster_stay_small(spark):
    # Ten sets of 90 n-grams, and 3000 of 100 in the next band of size.
    crowd = spark.range(3010).select("id", F.when(F.col("id") < 10, 90).otherwise(100).alias("n"), F.lit(1).alias("cluster"),
                                     F.lit(3010).alias("total"))
    for settled, most in ((F.lit(False), 3010 * 35), (F.col("id") >= 10, 3010 * 3)):
        units = jaccard._other_units(crowd.withColumn("settled", settled), 85, 100).groupBy("unit").count().collect()
        assert max(r["count"] for r in units) < 300 and sum(r["count"] for r in units) < most
    first = jaccard._first_units(crowd, 100).groupBy("unit").count().collect()
    assert max(r["count"] for r in first) < 300 and sum(r["count"] for r in first) < 2 * 3010


def test_small_clusters_get_more_groups_as_sets_grow(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SHARD_BYTES", 100)
    sets = spark.range(200).select(F.lit(bytes(1000)).alias("shared"))
    assert jaccard._groups(sets) == 2000 and jaccard._groups(sets.limit(0)) == 997


def test_repeated_passages_equal_brute_force(documents):
    texts = odd_texts(2)
    first, words = {}, [WORDS.findall(text or "") for text in texts]
    for n, row in enumerate(words):
        for at in range(len(row) - 12):
            first.setdefault(tuple(row[at:at + 13]), n)
    want = {}
    for n, row in enumerate(words):
        gone = {at + k for at in range(len(row) - 12) if first[tuple(row[at:at + 13])] < n for k in range(13)}
        want[n] = len(row), len(gone), " ".join(w for k, w in enumerate(row) if k not in gone)
    for settings in ({}, {"group_suffixes": 50, "rows_per_shard": 5}):
        got = substrings.drop_repeated_passages(documents(texts), **settings).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_ranges_hold_few_rows_and_bytes_whatever_the_ids(documents):
    ids = [source * 10**12 + n for source in range(-3, 80) for n in range(12)] + [2**63 - 1, -2**63]
    rows = documents([(i, "x" * (100 if i > 70 * 10**12 else 1)) for i in ids] + [(None, "y")])
    found = rows.select("doc_id", "text", range_number(rows, "doc_id", "text", 10, 500).alias("range")).collect()
    assert [r.range for r in found if r.doc_id is None] == [-1]
    found = sorted((r for r in found if r.doc_id is not None), key=lambda r: r.doc_id)
    assert [r.range for r in found] == sorted(r.range for r in found) and found[0].range >= 0
    held = Counter(r.range for r in found)
    assert max(held.values()) <= 10 and len(held) < 2 * len(ids) / 5
    size = Counter()
    for row in found:
        size[row.range] += len(row.text)
    assert max(size.values()) <= 500 + 100  # one text may reach over the limit


def test_common_lines_stay_in_the_last_document_only(documents):
    line = "This line is long enough to be looked at, É."
    texts = [f"a\n \t{line}\x0b\nb{n}" for n in range(4)] + [line.lower().replace("é", "É"), line.replace("É", "é"), None, ""]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_common_lines(documents(texts)).collect()}
    assert got == {**{n: (3, 1, f"a\nb{n}") for n in range(4)}, 4: (1, 0, texts[4]), 5: (1, 0, texts[5]),
                   6: (1, 0, None), 7: (1, 0, "")}


def test_exact_copies_and_texts_with_equal_digests(spark, documents, scratch):
    rows = [(3, "A b"), (5, "a B"), (4, "c d"), (1, None), (2, ""), (7, "É"), (8, "é"), (8, "é"), (None, "c d")]
    documents(rows).write.parquet(f"{scratch}/docs")
    want = Counter([(3, 5, 2, False), (5, 5, 2, True), (4, 4, 2, True), (None, 4, 2, False), (1, 2, 2, False),
                    (2, 2, 2, True), (7, 7, 1, True), (8, 8, 2, True), (8, 8, 2, False)])
    for name, digest in (("full", exact_dedup._digest), ("weak", lambda text: F.length(text).cast("string"))):
        got = exact_dedup.deduplicate(spark, f"{scratch}/docs", f"{scratch}/{name}", digest=digest).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want


def test_later_files_join_the_state_of_earlier_ones(spark, documents, scratch):
    for n in range(2):
        documents([(n, "same"), (n + 10, f"own {n}")]).write.mode("append").parquet(f"{scratch}/docs")
        got = exact_dedup.deduplicate(spark, f"{scratch}/docs", f"{scratch}/work").collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {0: (1, 2), 1: (1, 2), 10: (10, 1), 11: (11, 1)}


def test_secrets_are_live_unless_many_owners_hold_them(spark):
    # The credentials are made up for the test.
    example, own = "password = changeme123", "Token: 'Zq81xkP0aa'"
    rows = [(n, f"é {example}", f"owner{n}") for n in range(4)] + [(9, f"{own} secret: ab AKIA{'Q7' * 9}", "owner1"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in secret_scan.scan(docs).collect()}
    assert got == {**{n: [("assign", 2, 24, False)] for n in range(4)},
                   9: [("assign", 0, 18, True), ("access", 31, 53, True)], 10: []}
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[0] == f"é {example}" and clean[9] == "[secret]' secret: ab [secret]" and clean[10] is None


def test_language_of_unseen_texts(documents, spark):
    draw = random.Random(4)
    kinds = {"aa": "the and ing with over under".split(), "bb": "der und ein für über nicht".split()}
    rows = [(n, " ".join(draw.choices(kinds[lang], k=30)), lang) for n, lang in enumerate(["aa", "bb"] * 40)]
    filters = language.train(spark.createDataFrame(rows + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    texts = documents(["with the over", "nicht über", None, "", "123 !?", "漢"])
    got = [r[0] for r in texts.orderBy("doc_id").select(language.predict(F.col("text"), filters)).collect()]
    assert [r.lang for r in got[:5]] == ["aa", "bb", "und", "und", "und"]
    assert got[5].lang in ("aa", "bb")  # a letter, but of neither language
    assert all(0 <= r.score <= 1 for r in got)


def test_bpe_equals_the_tokenizers_library(documents, definition):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_str(definition)
    draw = random.Random(5)
    letters = [*"aabcdeeth  \n\t'sd19.=-_é漢ß\u0085　🙂", "<|endoftext|>", " the", "'ll", "====", "    "]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(2000)] + odd_texts()
    got = documents(texts).select("doc_id", bpe.encode_and_decode(F.col("text"), definition).alias("c")).collect()
    for row in got:
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert b"".join(i.to_bytes(4, "little") for i in ids) == bytes(row.c.ids)
        assert row.c.text == (texts[row.doc_id] or "")


def test_packing_places_every_piece_once(documents, definition):
    texts = odd_texts(6)
    got = packing.pack(documents(texts), definition, capacity=64).collect()
    sequences = {}
    for row in got:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert {r.doc_id for r in got} == set(range(len(texts)))
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 64 + 1


def test_packed_pieces_hold_the_token_ids(documents, definition):
    from tokenizers import Tokenizer

    reference, texts = Tokenizer.from_str(definition), odd_texts(8, copies=5)
    pieces = {}
    for row in packing.pack(documents(texts), definition, capacity=64).orderBy("doc_id", "piece").collect():
        assert len(row.ids) == 4 * row.length and len(pieces.get(row.doc_id, b"")) == 4 * row.start
        pieces[row.doc_id] = pieces.get(row.doc_id, b"") + bytes(row.ids)
    for n, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert pieces[n] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_long_runs_of_blanks_have_token_ids(definition):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_str(definition)
    text = "a b<|endoftext|>" + " \n" * 500_000 + " c's"
    assert packing.token_reader(definition)(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_reads_the_vocabulary_once(definition, monkeypatch):
    made = []
    monkeypatch.setattr(packing, "Vocabulary", lambda text: made.append(1) or bpe.Vocabulary(text))
    packing.token_reader.__wrapped__(definition + " ")("some words")
    assert len(made) == 1


def fewest_sequences(pieces, capacity):
    """By trying every arrangement."""
    best = len(pieces)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for n, room in enumerate(rooms):
            if room >= left[0] and room not in rooms[:n]:
                place(left[1:], [*rooms[:n], room - left[0], *rooms[n + 1:]])
        place(left[1:], [*rooms, capacity - left[0]])

    place(sorted(pieces, reverse=True), [])
    return best


def test_plans_are_near_the_optimum():
    draw = random.Random(3)
    for _ in range(30):
        pieces = [draw.randint(1, 20) for _ in range(9)]
        made = packing.plan(np.bincount(pieces, minlength=21))
        assert made.sequences <= fewest_sequences(pieces, 20) + 1
    # Where pieces are many, the linear program places most of them, with hardly any room lost.
    # Pieces of up to half a sequence leave room for others, so the number of tokens bounds the optimum closely.
    demand = np.array([0] + [draw.randint(1, 200) for _ in range(128)] + [0] * 128)
    made = packing.plan(demand)
    assert made.by_program > 0.7 * demand.sum() and made.sequences <= 1.003 * (demand @ np.arange(257)) / 256 + 1


def test_fingerprints_follow_the_text(documents):
    texts = odd_texts(7)
    got = {r.doc_id: r for r in syncmers.compare_with_edit(documents(texts)).collect()}
    for n, text in enumerate(texts):
        text, after = text or "", texts[n - 1] or ""
        third = len(text) // 3
        assert got[n].edited == text[:len(text) - third] + after[:third]
        assert 0 <= got[n].near_edited <= 1
    assert got[8].near_edited > 0.4 and got[10].anchors == got[len(texts) - 6].anchors


def test_short_texts_have_anchors_of_their_own(documents):
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(units)) for units in range(1, 15) for _ in range(20)]
    found = documents(texts + ["", " "]).select("doc_id", syncmers.anchors(F.col("text")).alias("anchors")).collect()
    anchors = {r.doc_id: tuple(r.anchors) for r in found}
    assert anchors.pop(len(texts)) == anchors.pop(len(texts) + 1) == ()
    assert all(anchors.values()) and len(set(anchors.values())) == len(texts)


def test_empty_tables(documents, definition, spark):
    none = documents([])
    for result in (jaccard.link(none), substrings.drop_repeated_passages(none), line_dedup.drop_common_lines(none),
                   secret_scan.scan(none), packing.pack(none, definition), syncmers.compare_with_edit(none),
                   none.select(language.predict(F.col("text"), language.train(none)))):
        assert result.count() == 0
