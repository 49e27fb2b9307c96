"""Document operators against brute force, library encoders and worked cases, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from leadforge.llm import bpe, decontaminate, language, licenses, minhash, quality, token_files
from leadforge.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, kept string, component_id string"
RANDOM = random.Random(5)
WORDS = [f"w{k}" for k in range(400)]


def prose(n: int) -> list[str]:
    return RANDOM.choices(WORDS, k=n)


def docs(spark, rows):
    """A documents table; its two last columns clash with names that the operators use."""
    return spark.createDataFrame([(i, t, lang, "site", "x", "y") for i, t, lang in rows], DOCS)


ODD = [
    (1, "It's 12 o'clock,  isn't it?\n\n", "en"), (2, None, None), (3, "", "en"), (4, " \t ", None), (None, "no id", "en"),
    (5, "漢字 テスト 🙂 é", None), (6, "x" * 3000, "en"), (7, "A b", "en"), (7, "A b", "en"), (8, "<|endoftext|> a", "en"),
]


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_byte_bpe_matches_the_library_and_decodes_exactly(spark, rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    alphabet = "ab c\n\t'sTé漢🙂1 2,.!\x1c\xa0  "
    rows = ODD + [(100 + k, "".join(RANDOM.choices(alphabet, k=40)), None) for k in range(200)]
    want = sorted(
        (i or 0, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t, _ in rows for ids in [library.encode_ordinary(t or "")]
    )
    got = bpe.digests(docs(spark, rows), rank_file).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == want
    apart = bpe.decode(bpe.encode(docs(spark, ODD), rank_file), rank_file)
    assert sorted(r.decoded.decode() for r in apart.collect()) == sorted(t or "" for _, t, _ in ODD)


def test_each_distinct_word_is_split_and_merged_once(rank_file, monkeypatch):
    coder, split = bpe.ByteBpe(rank_file), []
    pieces = coder.pieces
    monkeypatch.setattr(coder, "pieces", lambda word: split.append(word) or pieces(word))
    assert coder.encode(pa.array(["qzx qzx, abc qzx", "qzx abc qzx,", None, ""])).value_lengths().to_pylist()[2:] == [0, 0]
    assert sorted(split) == sorted(["", "qzx", " qzx", " qzx,", " abc"])


def test_byte_bpe_cuts_texts_at_any_white_space_as_the_library_does(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Made up for this test: blanks beside every kind of white space and control character.
    alphabet = "ab    \n\t\r\x1c\x1f\x85\xa0\u2003\u2028\u200b\u3000\x00,'s1é漢"
    own = random.Random(6)
    texts = ["".join(own.choices(alphabet, k=own.randrange(12))) for _ in range(5000)] + [" ", "    a", "a\n    b", "a " * 300]
    coder = bpe.ByteBpe(rank_file)
    ids = coder.encode(pa.array([None, *texts]))
    assert ids.to_pylist() == [[], *(library.encode_ordinary(t) for t in texts)]
    assert coder.decode(ids).to_pylist() == [b"", *(t.encode() for t in texts)]


def test_token_files_keep_order_and_ids(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    library, path = Tokenizer.from_str(definition), scratch_path(spark, "token-test")
    rows = [r for r in ODD if r[0] != 7] + [(20 + k, " ".join(prose(30)) + ", ΑΣ İ.", None) for k in range(40)]
    token_files.write_tokens(docs(spark, rows), definition, path, end_id=2)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.with_crc32(token_files.read_tokens(spark, path)).collect()}
    start = 0
    for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_latin_words_skip_the_steps_that_leave_them_as_they_are(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = token_files.WordTokenizer(f.read())
    alphabet = "abzABZéßŉİıªǆΣσς漢e\u0301ſ1².,'!$<|>_-\t\n\u00a0   "
    texts = ["".join(RANDOM.choices(alphabet, k=60)) for _ in range(3000)] + ["it's a.'s x'' <|endoftext|>! Zoë***"]
    want = [np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert words(texts) == want
    words(["!? ,"])
    monkeypatch.setattr(words, "tokenizer", None)  # from here on, nothing may go through all steps
    assert words(["Gästezimmer, frühstück!? GÄSTEZIMMER!?"])[0]


def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = token_files.WordTokenizer(f.read())
    words(["Zoé, zoé. zoé's (ZOÉ)\nreed; reed?! reed"])
    assert set(words.cache) == {"", "zoé", "reed", "(zoé", ",", ".", "'s", ")", ";", "?!"}
    monkeypatch.setattr(token_files, "CACHED_WORDS", 40)  # the cache is emptied time and again
    # Made up for this test: letters that become two characters, with marks after them.
    texts = ["\u0130\u0338', \u0958, \u0130.'s e\u0301, a|b <|endoftext|>, ×, ÷. µ,", "", " ", "\n,"]
    texts += ["".join(RANDOM.choices("abcdé',. \n", k=40)) for _ in range(100)]
    want = [np.array(words.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [words([t])[0] for t in texts] == want == words(texts)


def sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(spark):
    rows = list(ODD)
    for group in range(6):
        first = prose(80)
        for k in range(25):
            words = list(first)
            for _ in range(RANDOM.randint(0, 9)):
                words[RANDOM.randrange(80)] = RANDOM.choice(WORDS)
            rows.append((100 * (group + 1) + k, " ".join(words), None))
    template = prose(60)
    for k in range(40):  # one template filled in differently, every fourth text but for one word like the last
        filled = filled[:-1] + ["other"] if k % 4 == 3 else template + prose(20)
        rows.append((1000 + k, " ".join(filled), None))
    known = {i: sets(t, 2) for i, t, _ in rows if i is not None}
    root = {i: i for i in known}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in known:
        for b in known:
            common = len(known[a] & known[b])
            if a < b and known[a] and 100 * common >= 80 * len(known[a] | known[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = minhash.near_duplicates(docs(spark, rows), 2).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None or r.kept
        else:
            assert (r.component_id, r.n_shingles, r.kept) == (find(r.doc_id), len(known[r.doc_id]), find(r.doc_id) == r.doc_id)


def test_texts_of_one_template_are_ruled_out_before_they_are_compared(spark):
    template = list(range(70))
    rows = [(k, k, [*template, *range(1000 * k + 1000, 1000 * k + 1030)]) for k in range(50)]
    rows += [(50, 50, [*rows[0][2][:-1], -1]), (51, 51, []), (0, 52, [-2])]
    got = minhash.with_possible_partners(spark.createDataFrame(rows, "doc_id long, set_id long, shingles array<long>"), 80)
    assert sorted(r.doc_id for r in got.collect()) == [0, 50, 51]


def test_only_the_smallest_members_of_buckets_are_dealt_out_for_comparison(spark, monkeypatch):
    words, other = prose(80), " ".join(prose(80))
    rows = [(k, " ".join([*words[:k], f"changed{k}", *words[k + 1:]]), None) for k in (1, 2, 3)]
    rows += [(4, other, None), (2, other + " more", None)]
    asked = []
    monkeypatch.setattr(minhash, "broadcast_if_small", lambda df: asked.append({r.doc_id for r in df.collect()}) or df)
    got = minhash.near_duplicates(docs(spark, rows), 2).collect()
    assert {r.component_id for r in got} == {1}  # the repeated 2 links both groups
    members, smallest = asked
    assert members == {1, 2, 3, 4} and 1 in smallest and not smallest & {3, 4}


def test_benchmark_passages_survive_changed_words(spark):
    item, other = prose(40), prose(6)
    changed = list(item)
    for k in (3, 11, 19, 27, 35):
        changed[k] = "other"
    rows = [
        (1, " ".join(prose(50) + item + prose(5)), None), (2, " ".join(prose(9) + changed), None), (3, " ".join(prose(300)), None),
        (4, " ".join(prose(20) + item[5:13] + prose(20)), None), (5, " ".join(prose(20) + item[:14]), None), (6, " ".join(other).upper(), None), *ODD,
    ]
    rows = [(i, t, x) for i, t, x in rows if i is None or t is not None or i == 2]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, ""), (13, "a b"), (14, ", ".join(other))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in decontaminate.overlaps(docs(spark, rows), benchmark).collect()}
    assert {k for k in got if k[0] in (3, 4)} == set()
    assert got[1, 10][:2] == (50, 40) and got[2, 10] == (9, 40, 35) and (5, 10) in got and got[6, 14] == (0, 6, 6)


def test_masks_find_every_window_with_two_changes():
    from itertools import combinations

    for changed in combinations(range(13), 2):
        assert any(not {s + p for p in m} & set(changed) for m in decontaminate.MASKS for s in range(13 - m[-1]))


def test_masks_find_every_passage_with_a_fifth_changed():
    from itertools import combinations

    for n in range(8, 21):
        whole = [sum(1 << s + p for p in m) for m in decontaminate.MASKS for s in range(n - m[-1])]
        for changed in combinations(range(n), n // 5):
            bits = sum(1 << k for k in changed)
            assert any(not seed & bits for seed in whole), (n, changed)


def test_short_benchmark_items_survive_changed_words():
    for n, most in ((5, 0), (7, 0), (8, 1), (9, 1), (10, 2), (12, 2), (15, 3)):
        words = [f"q{k}" for k in range(n)]
        items = decontaminate.Items([(1, " ".join(words))], 13, 0.8)
        for changes in range(most + 2):
            text = items.words[0].copy()
            text[[3, 7, 11, 0][:changes] if n > 11 else [3, 7, 0][:changes]] = 1
            assert bool(list(items.search(text))) == (changes <= most), (n, changes)


def test_licence_phrases_tags_and_expressions(spark):
    rows = [
        (1, "Released under the MIT License. mit license", None), (2, "x\nSPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) AND BSD-3-Clause */", None),
        (3, "admit licenses", None), (4, None, None), (5, "CC BY-NC 4.0 / GNU General\nPublic License", None),
    ]
    got = {r.doc_id: r for r in licenses.scan(docs(spark, rows)).collect()}
    assert (got[1].n_words, got[1].base_starts, got[1].labels) == (7, [3, 5], ["mit"])
    assert got[2].labels == ["bsd", "gpl", "mit"] and got[2].accepted and got[2].score == 1.0
    assert got[3].labels == [] and got[4].n_words == 0
    assert got[5].base_starts == [0, 5] and got[5].base_labels == ["cc-by", "gpl"]
    assert licenses.to_postfix("A OR B AND C") == ["A", "B", "C", "and", "or"]
    assert licenses.evaluate("MIT AND") is None and licenses.evaluate("(MIT") is None


def invented(letters, n):
    """Made-up words of one alphabet, as a stand-in for a language."""
    return " ".join("".join(RANDOM.choices(letters, k=RANDOM.randint(3, 8))) for _ in range(n))


def test_language_on_held_out_texts(spark):
    kinds = {"aa": "abcdefghé", "bb": "hijklmnoü", "cc": "qrstuvwxa"}
    rows = [(k, invented(kinds[lang], 60), lang) for k in range(240) for lang in [list(kinds)[k % 3]]]
    rows += [(1000, None, None), (1001, "12 -- 3!", "aa"), (1002, "", None), (None, invented(kinds["aa"], 60), None)]
    got = language.identify(docs(spark, rows)).collect()
    named = {i: lang for i, _, lang in rows[:240]}
    held = [r for r in got if r.held_out and r.doc_id in named]
    assert len(held) > 30 and np.mean([named[r.doc_id] == r.lang_pred for r in held]) > 0.95
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id and r.doc_id >= 1000} == {1000: "und", 1001: "und", 1002: "und"}
    assert all(r.lang_pred == "und" for r in language.identify(docs(spark, [(1, "abc", None)])).collect())


def test_texts_in_languages_never_learned_are_close_to_none(spark):
    kinds = {"aa": "abcdefghé", "bb": "hijklmnoü"}
    rows = [(k, invented(kinds[lang], 60 if k % 5 else 4), lang) for k in range(240) for lang in [list(kinds)[k % 2]]]
    rows += [(1000, invented("жзийклмн", 60), None), (1001, invented("qrstuvwxyz", 60), None), (1002, invented("αβγδεζ", 5), None)]
    left = corpus_pipeline.keep_known_languages(spark, docs(spark, rows), "").collect()
    assert sorted(r.doc_id for r in left) == list(range(240))


def test_languages_of_only_short_or_long_texts_are_learned(spark):
    kinds = {"aa": ("abcdefghé", 60), "bb": ("hijklmnoü", 5), "cc": ("qrstuvwxz", 4000)}
    rows = [(k, invented(*kinds[lang]), lang) for k in range(90) for lang in [list(kinds)[k % 3]]]
    got = language.identify(docs(spark, rows)).where("held_out").collect()
    assert {r.lang_pred for r in got} == set(kinds) and all(r.lang_pred == rows[r.doc_id][2] for r in got)


def test_quality_keeps_prose_and_drops_debris(spark):
    rows = [(k, ("!! ".join(prose(60)).upper() if k % 4 == 0 else " ".join(prose(60)) + "."), "en") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 != 0), 0) for k in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.rate(docs(spark, [*rows, (900, None, None), (901, " ", "en")]), labels).collect()}
    assert np.mean([got[k].kept == (k % 4 != 0) for k in range(1, 200, 2)]) == 1.0
    assert not got[900].kept and got[900].score == 0 and not got[901].kept


def test_stages_drop_rows_without_a_doc_id(spark, scratch):
    passage = " ".join(prose(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    good = [(k, " ".join(prose(60)) + ".", "en") for k in range(100)]
    poor = [(100 + k, "!! ".join(prose(60)).upper(), "en") for k in range(100)]
    labels = [(i, int(i < 100), 0) for i, _, _ in good + poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = docs(spark, [*good, *poor, (None, poor[0][1], "en"), (None, good[0][1], "en")])
    assert [r.text for r in corpus_pipeline.keep_good_texts(spark, rows, scratch).where("doc_id IS NULL").collect()] == [good[0][1]]
    rows = docs(spark, [*good, (None, "12 -- 3!", None), (None, good[0][1], None)])
    assert [r.text for r in corpus_pipeline.keep_known_languages(spark, rows, scratch).where("doc_id IS NULL").collect()] == [good[0][1]]
    rows = docs(spark, [(None, passage, None), (None, good[0][1], None), (1, passage, None), (1, good[1][1], None)])
    left = corpus_pipeline.drop_benchmark_passages(spark, rows, scratch).collect()
    assert sorted(r.text for r in left) == sorted([good[0][1], good[1][1]])


def test_near_copies_are_removed_row_by_row(spark):
    a, b, c = (" ".join(prose(60)) for _ in range(3))
    rows = docs(spark, [(1, a, None), (1, b, None), (2, a, None), (None, b, None), (None, c, None), (3, None, None)])
    left = corpus_pipeline.keep_one_of_near_copies(spark, rows, "").collect()
    assert sorted(r.text or "" for r in left) == sorted(["", a, b, c])


def test_quality_counts_marks_over_all_words():
    for rows in (50, 250, 500, 1000):
        table = np.frombuffer(b"12 ab cd 30$\n" * rows, np.uint8)
        assert quality.features(table)[-1] == 0.25


def test_empty_tables(spark, rank_file):
    none = docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        bpe.digests(none, rank_file), minhash.near_duplicates(none), decontaminate.overlaps(none, items), licenses.scan(none),
        language.identify(none), quality.rate(none, labels),
    ):
        assert result.collect() == []


def longest_overlap(text, item, min_words, share):
    """(n_words, first_word) of the longest good stretch with the item at any offset, by trying all."""
    best = (0, 0)
    need = share if len(item) >= 8 else 1.0
    for shift in range(-len(item), len(text)):
        low, high = max(0, -shift), min(len(item), len(text) - shift)
        same = [text[shift + k] == item[k] for k in range(low, high)]
        for a in range(len(same)):
            for b in range(a + min(min_words, len(item)), len(same) + 1):
                if sum(same[a:b]) >= need * (b - a) - 1e-9:
                    best = max(best, (b - a, -(shift + low + a)))
    return best[0]


def test_benchmark_overlaps_equal_all_offsets(spark):
    kinds = [f"b{k}" for k in range(60)]
    items = {k: RANDOM.choices(kinds, k=n) for k, n in enumerate([3, 4, 5, 7, 8, 13, 20, 30])}
    rows = []
    for k in range(60):
        words = RANDOM.choices(kinds, k=RANDOM.randint(0, 15))
        piece = list(RANDOM.choice(list(items.values())))
        for _ in range(RANDOM.randint(0, 3)):
            piece[RANDOM.randrange(len(piece))] = "zz"
        rows.append((k, " ".join(words + piece[RANDOM.choice([0, 0, 2]) :] + words[:4]), None))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    for least in (5, 3):
        want = {
            (i, k): n for i, text, _ in rows for k, item in items.items()
            if len(item) >= least and (n := longest_overlap(text.split(), item, 13, 0.8))
        }
        got = {(r.doc_id, r.item_id): r.n_words for r in decontaminate.overlaps(docs(spark, rows), benchmark, least_words=least).collect()}
        assert got == want and want


def licence_places(text):
    """Every place of a base phrase, by comparing all words."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = [p.split() for p in licenses.BASE_PHRASES]
    return len(words), sorted(k for k in range(len(words)) for p in phrases if words[k : k + len(p)] == p)


def test_licence_phrases_equal_a_word_by_word_search(spark):
    parts = ["GNU", "General", "public", "license", "Apache", "MIT", "cc", "by", "é", "x1", "LICENSE mit"]
    rows = [(k, RANDOM.choice([" ", "-", "\n"]).join(RANDOM.choices(parts, k=RANDOM.randint(0, 60))), None) for k in range(300)] + ODD
    got = sorted((r.doc_id or 0, r.n_words, sorted(r.base_starts)) for r in licenses.scan(docs(spark, rows)).collect())
    assert got == sorted((i or 0, *licence_places(t)) for i, t, _ in rows)


def test_non_commercial_and_no_derivatives_licences_are_not_accepted(spark):
    texts = ["SPDX-License-Identifier: CC-BY-NC-ND-4.0", "licensed under CC BY-NC-ND", "licensed under CC BY-ND 4.0", "licensed under CC BY 4.0"]
    got = {r.doc_id: (r.accepted, r.base_labels) for r in licenses.scan(docs(spark, [(k, t, None) for k, t in enumerate(texts)])).collect()}
    assert [got[k][0] for k in range(4)] == [False, False, False, True] and got[1][1] == ["cc-by"]


def test_long_texts_take_time_in_proportion(spark):
    began = time.monotonic()
    notices = "Released under the MIT License. " * 60_000  # about 2 MB
    same = "same " * 300_000
    found = licenses.scan(docs(spark, [(1, notices, None)])).first()
    assert len(found.base_starts) == 60_000 and found.base_starts[-1] == 5 * 60_000 - 2
    benchmark = spark.createDataFrame([(1, "same " * 40), (2, "same " * 20 + "other " + "same " * 19)], "item_id long, text string")
    got = {r.item_id: (r.first_word, r.n_words) for r in decontaminate.overlaps(docs(spark, [(1, same, None)]), benchmark).collect()}
    assert got == {1: (0, 40), 2: (0, 40)}
    assert time.monotonic() - began < 60


def test_quality_leaves_a_documents_own_evidence_out_of_its_sites_record(spark):
    rows = [(k, " ".join(prose(60)) + ("." if k % 3 else " !!! $$$"), "en" if k % 2 else None) for k in range(90)]
    table = docs(spark, [*rows, (900, None, "en")]).withColumn("source", (F.col("doc_id") % 7).cast("string"))
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(90)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.rate(table, labels).collect()}
    scores = {k: got[k].text_score for k in range(90)}
    host, path = (lambda k: k % 7), (lambda k: (k % 7, k % 2))
    overall = sum(scores.values()) / 90

    def strength(groups, parent):
        n = {g: sum(1 for k in scores if groups(k) == g) for g in {groups(k) for k in scores}}
        rate = {g: sum(s for k, s in scores.items() if groups(k) == g) / n[g] for g in n}
        noise = {g: parent(g) * (1 - parent(g)) for g in n}
        between = max(0.0, (sum(n[g] * (rate[g] - parent(g)) ** 2 for g in n) - sum(noise.values())) / sum(n[g] * noise[g] for g in n))
        return min(1e4, max(1.0, 1 / between - 1)) if between > 1e-4 else 1e4

    def record(groups, g, without=None):
        own = [s for k, s in scores.items() if groups(k) == g and k != without]
        return sum(own), len(own)

    w = strength(host, lambda g: overall)
    rate = lambda h, without=None: (record(host, h, without)[0] + w * overall) / (record(host, h, without)[1] + w)
    v = strength(path, lambda g: rate(g[0]))
    for k in scores:
        good, n = record(path, path(k), k)
        assert abs(got[k].site_rate - (good + v * rate(host(k), k)) / (n + v)) < 1e-9
    assert got[900].score == 0


def test_very_many_languages_are_learned_from_a_bounded_sample(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    kinds = {f"l{k:03}": RANDOM.sample(letters, 6) for k in range(200)}
    rows = [(k, invented(kinds[lang], 40), lang) for k in range(6000) for lang in [f"l{k % 200:03}"]]
    found = list(language.learning_samples(docs(spark, rows)))
    assert len(found) <= language.MOST_SAMPLES and len({lang for _, lang in found}) == 200
    held = language.identify(docs(spark, rows)).where("held_out").collect()
    assert np.mean([r.lang_pred == f"l{r.doc_id % 200:03}" for r in held]) > 0.9
