"""The text operators against brute force, round trips and held-out labels, on small built corpora with odd rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import (
    decontamination, language_id, line_dedup, lz_dedup, near_dedup, quality, repeats, suffix_dedup, token_counts, toxicity, transducer,
)

SCHEMA = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t", "x", "a" * 3000, "word " * 5000, "word " * 5000]


def _docs(spark, texts, **extra):
    """Documents whose ids are null at each ninth place, with extra columns named like results."""
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("own"), "key": F.lit(None), "n_words": F.lit(1)})
    return docs.withColumns({k: F.lit(v) for k, v in extra.items()})


def _ids(n):
    return [i if i % 9 else None for i in range(n)]


def _mixture(symbols, joiner, seed):
    """Made-up texts that share pieces of one base text, some with single changes, and a few rows twice."""
    rng = random.Random(seed)
    base = [rng.choice(symbols) for _ in range(400)]
    texts = []
    for k in range(60):
        start, other = rng.randrange(330), rng.randrange(330)
        text = base[start : start + rng.randrange(5, 90)] + [rng.choice("pqr") for _ in range(rng.randrange(30))] + base[other : other + rng.randrange(60)]
        if k % 3 == 0 and len(text) > 9:
            text[rng.randrange(len(text))] = "Q"
        texts.append(joiner.join(text))
    return [*texts, *texts[10:14]]


def _uncovered(sequences, length):
    """For each sequence, flags of what no repeated window of ``length`` covers, by comparing all windows."""
    counts = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    for s in sequences:
        keep = np.ones(len(s), bool)
        for i in range(len(s) - length + 1):
            if counts[tuple(s[i : i + length])] > 1:
                keep[i : i + length] = False
        yield keep


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_match_brute_force(spark, seed):
    texts = ODD_TEXTS[:4] + ["a" * 100, "ab" * 60] + _mixture("abé \n", "", seed)
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(_docs(spark, texts), 40).collect())
    data = [(t or "").encode() for t in texts]
    want = [(i, len(d), int((~k).sum()), np.frombuffer(d, np.uint8)[k].tobytes()) for i, d, k in zip(_ids(len(data)), data, _uncovered(data, 40))]
    assert got == Counter(want)


def test_repeated_strings_in_many_texts_of_three_bytes_a_character(spark):
    # Made-up Chinese texts: 1.5 million characters, 4.5 million bytes. Two of them share 100 characters.
    codes = np.random.default_rng(4).integers(0x4E00, 0x9FA0, (1500, 1000), dtype=np.uint32)
    codes[1200, 50:150] = codes[7, 800:900]
    docs = spark.createDataFrame([(i, row.tobytes().decode("utf-32-le")) for i, row in enumerate(codes)], SCHEMA).coalesce(1)
    found = suffix_dedup.remove_repeated_strings(docs, 60).where("n_removed > 0").collect()
    assert sorted(r.doc_id for r in found) == [7, 1200]
    assert all(300 <= r.n_removed < 306 and r.n_spans == 1 for r in found)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    texts = ODD_TEXTS[:4] + ["x " * 40, "a b " * 30] + _mixture("ab c dé e f g".split(), " ", seed)
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in lz_dedup.remove_repeated_sequences(_docs(spark, texts), 13).collect())
    words = [(t or "").split() for t in texts]
    want = [(i, len(w), int((~k).sum()), " ".join(np.array(w, object)[k])) for i, w, k in zip(_ids(len(words)), words, _uncovered(words, 13))]
    assert got == Counter(want)


def test_cut_runs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 100)
    test_repeated_strings_match_brute_force(spark, 1)
    test_repeated_passages_match_brute_force(spark, 1)


def test_a_passage_that_all_texts_quote_is_compared_in_parts(spark):
    # Made-up texts with one passage of 600 letters, each in surroundings of its own.
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    passage, limit = letters(600), repeats.BLOCK_BYTES * 3 // 2
    docs = spark.createDataFrame([(i, letters(200) + passage + letters(200)) for i in range(9000)], SCHEMA)
    compare = suffix_dedup.repeated_strings(400)

    def bounded(texts, counts):
        assert sum(map(len, texts)) <= limit
        return compare(texts, counts)

    found = repeats.repeated_windows(docs, repeats.Windows(400, 192, 16, repeats.byte_symbols), bounded).collect()
    removed = [np.flatnonzero(repeats.covered(r.spans, 1000, 400)) for r in found]
    assert len(removed) == 9000
    assert all(190 < r[0] <= 200 and 799 <= r[-1] < 810 and len(r) == r[-1] - r[0] + 1 for r in removed)


def test_only_runs_are_moved_on_when_a_crowded_core_is_cut(spark, monkeypatch):
    # Made-up texts of 5,000 letters with one passage of 60, each in surroundings of its own.
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    passage, rounds, longest = letters(60), [], []
    docs = spark.createDataFrame([(i, letters(2000) + passage + letters(2940)) for i in range(40)], SCHEMA)

    def watched(df, purpose):
        table = stored(df, purpose)
        rounds.append(purpose == "runs")
        longest.extend(table.agg(F.max(F.octet_length(c))).first()[0] or 0 for c, t in table.dtypes if t in ("string", "binary"))
        return table

    stored = repeats.stored
    monkeypatch.setattr(repeats, "CROWD", 100)
    monkeypatch.setattr(repeats, "stored", watched)
    found = suffix_dedup.remove_repeated_strings(docs, 40).collect()
    assert all(60 <= r.n_removed < 70 and r.n_spans == 1 for r in found)
    assert sum(rounds) > 1
    assert 40 <= max(longest) < 80


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):  # each made-up text four times, with one word changed at the end
        words = [f"w{rng.randrange(9999)}" for _ in range(120)]
        texts += [" ".join([*words[:-1], f"v{k}"]) for k in range(4)]
    texts += ["", None, " "]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: min(i // 4 * 4, 48) for i in range(51)}
    assert near_dedup.drop_near_duplicates(_docs(spark, ODD_TEXTS + ODD_TEXTS)).count() == 4
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicate_classes_match_a_comparison_of_all_pairs(spark):
    # Made-up texts around two base texts, changed at up to nine places, so that many pairs lie near the threshold.
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(9999)}" for _ in range(150)] for _ in range(2)]
    texts = []
    for k in range(160):
        words = list(bases[k % 2])
        for _ in range(rng.randrange(10)):
            words[rng.randrange(150)] = f"v{rng.randrange(9999)}"
        texts.append(" ".join(words))
    bags = [Counter(zip(*(t.split()[i:] for i in range(5)), strict=False)) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    assert len(set(label)) > 4
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(label))


def test_near_duplicates_within_a_large_family_of_one_template(spark):
    # Made-up pages with a similarity of about 0.72 by their template. Each of the first 100 has one near copy, at 0.81.
    rng = random.Random(6)
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template = own(85)
    pages = [template + own(16) for _ in range(3900)]
    pages += [page[:91] + own(10) for page in pages[:100]]
    docs = spark.createDataFrame([(i, " ".join(page)) for i, page in enumerate(pages)], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: i if i < 3900 else i - 3900 for i in range(4000)}


def test_signatures_estimate_weighted_jaccard():
    code = np.arange(400, dtype=np.uint64) * np.uint64(7919)
    one, other = np.random.default_rng(1).integers(1, 9, (2, 400))
    agree = []
    for turn in range(40):
        seeds = near_dedup.mixed(code + np.uint64(turn * 10**9))
        left, right = (near_dedup.bag_min_hash(np.zeros(400, int), seeds, c, 1)[0] for c in (one, other))
        agree.append((left == right).mean())
    assert abs(np.mean(agree) - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.04


def test_boilerplate_lines_stay_once(spark):
    rows = [(i, f"own {i}\nshared by all\n\nshared by two {i % 2}", f"site{i}") for i in range(12)] + [(None, None, None), (12, "", "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_removed", F.lit("own"))
    found = {r.row.doc_id: (r.row.text, r.n_removed) for r in line_dedup.dedup_lines(docs, min_sites=7).collect()}
    assert found[0] == ("own 0\nshared by all\n\nshared by two 0", 0)
    assert found[5] == ("own 5\n\nshared by two 1", 1)
    assert found[None] == (None, 0) and found[12] == ("", 0)
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def _without_boilerplate(rows, min_sites):
    """Texts without all but the first occurrence of each line that ``min_sites`` sites share, by plain counting."""
    sites: dict = {}
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sites.setdefault(line, set()).add(site or "")
    seen, made = set(), []
    for i, text, _ in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            common = len(sites.get(line, ())) >= min_sites
            if not (common and line in seen):
                kept.append(line)
            if common:
                seen.add(line)
        made.append((i, None if text is None else "\n".join(kept)))
    return made


def test_boilerplate_matches_plain_counting(spark):
    """Lines on 9, 10 and 11 sites, with a threshold of 10, and lines of blanks on all of them."""
    rng = random.Random(21)
    rows = []
    for i in range(60):
        lines = [f"own {i}", "\t", " ", "\u00a0", "", *[f"on {n} sites" for n in (9, 10, 11) if i % 20 < n], f"again {i % 3}"]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), f"site {i % 20}" if i % 20 else None))
    rows.append((60, None, "site 1"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sorted((r.row.doc_id, r.row.text) for r in line_dedup.dedup_lines(docs, min_sites=10).collect())
    assert found == _without_boilerplate(rows, 10)
    assert any("on 9 sites" in t for _, t in found[30:60]) and not any("on 10 sites" in t for _, t in found[30:60])


def test_leaks_do_not_depend_on_the_parts_of_a_benchmark(spark, monkeypatch):
    rng = random.Random(8)
    text = lambda n: " ".join(f"{rng.choice('abcd')}{rng.randrange(40)}" for _ in range(n))
    items = [(i, f"{text(rng.randrange(8, 40))}. {text(6)}.") for i in range(80)]
    docs = spark.createDataFrame([(i, f"{text(100)} {item[: len(item) * (6 + i % 5) // 10]} {text(60)}") for i, item in items], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = lambda: sorted(map(tuple, decontamination.find_leaks(docs, benchmark, overlap=0.5).collect()))
    whole = leaks()
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 2000)
    assert leaks() == whole and len(whole) > 10


def test_leaks_are_whole_items_only(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(300)}" for _ in range(n))
    items = [(i, f"{text(20)}. {text(6)}.") for i in range(60)]
    docs = [(i, f"{text(300)} {item} {text(90)}") for i, item in items[:30]] + [(i + 30, text(200) + item.split(". ")[0]) for i, item in items[30:]]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame([*docs, (None, None), (70, "")], SCHEMA), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(30)]
    assert decontamination.find_leaks(_docs(spark, ODD_TEXTS), benchmark.limit(0)).count() == 0
    assert decontamination.drop_leaks(_docs(spark, ODD_TEXTS), benchmark).count() == len(ODD_TEXTS)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    parts = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein lich ver".split()}  # two made-up languages
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(80))
    labelled = spark.createDataFrame([(text(lang), lang) for lang in parts for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    learned = language_id.language_dictionaries(labelled)
    # A text that most rows repeat doesn't crowd out the others.
    copied = labelled.union(labelled.where("text IS NOT NULL").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(99)))).drop("n"))
    assert language_id.language_dictionaries(copied) == learned
    docs = spark.createDataFrame([(i, text("ab"[i % 2] * 2)) for i in range(40)], SCHEMA)
    assert all(r.lang_pred == "ab"[r.doc_id % 2] * 2 and r.reliable for r in language_id.identify_language(docs, learned).collect())
    odd = language_id.identify_language(_docs(spark, [None, "", "12 !?"]), learned).collect()
    assert [r.lang_pred for r in odd] == ["und"] * 3
    assert language_id.language_dictionaries(labelled.limit(0)) == {}


def _letter_ratios(rows):
    """Log-likelihood ratios of all letters after their contexts, by plain counting."""
    counts = {0: Counter(), 1: Counter()}
    for text, toxic in rows:
        for word in text.split():
            padded = f" {word} "
            counts[toxic].update((padded[max(i - toxicity.CONTEXT, 0) : i], padded[i]) for i in range(1, len(padded)))
    seen = set(counts[0]) | set(counts[1])
    follows = Counter((context[-2:], letter) for context, letter in seen)
    alphabet = len({letter for _, letter in seen})

    def discounted(n, table, group, lower):
        members = [m for k, m in table.items() if k[0] == group]
        return (max(n - 0.75, 0) + 0.75 * len(members) * lower) / sum(members) if members else lower

    def ratio(context, letter):
        lower = discounted(follows[context[-2:], letter], follows, context[-2:], 1 / alphabet)
        toxic, ordinary = (discounted(counts[c][context, letter], counts[c], context, lower) for c in (1, 0))
        return math.log(toxic / ordinary)

    return {(*k,): ratio(*k) for k in seen}


def test_letter_ratios_match_plain_counting(spark):
    rng = random.Random(3)
    rows = [(" ".join("".join(rng.choices("abç", k=rng.randrange(1, 11))) for _ in range(20)), i % 2) for i in range(12)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows + [(None, 1), ("c", None), ("c", 2)], "text string, toxic int"))
    found = {(r.context, r.letter): r.ratio for r in model.letters.collect()}
    assert found == pytest.approx(_letter_ratios(rows))


def test_all_words_of_a_text_are_weighed(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abç", k=rng.randrange(1, 11))) for _ in range(n))
    rows = [(text(20), i % 2) for i in range(12)]
    ratios = _letter_ratios(rows)

    def figure(text):
        words = [f" {w} " for w in text.split()]
        ratio = lambda w: sum(ratios[w[max(i - toxicity.CONTEXT, 0) : i], w[i]] for i in range(1, len(w)))
        total = sum(math.log(1 - toxicity.TOXIC_SHARE + toxicity.TOXIC_SHARE * math.exp(ratio(w))) for w in words)
        return math.asinh(10 * total / (len(words) + toxicity.FEW_WORDS))

    texts = [t for t, _ in rows] + [f"{rows[0][0]} {rows[1][0]}", "", None]
    for most in (toxicity.LETTERS_AT_HAND, 100, 0):  # all letters at hand, some and none
        monkeypatch.setattr(toxicity, "LETTERS_AT_HAND", most)
        model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
        found = {r.doc_id: r.figure for r in toxicity.toxic_signs(spark.createDataFrame(list(enumerate(texts)), SCHEMA), model).collect()}
        assert found == pytest.approx({i: figure(t or "") for i, t in enumerate(texts)})


def test_toxic_words_raise_the_score(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("th er on an re in ed".split(), k=3)) for _ in range(60)]
        if i % 5 == 0:  # a made-up insult
            words[10:13] = ["zgrumpf"] * 3
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    labels = docs.where("doc_id < 400").select("doc_id", "toxic", F.lit(1).alias("quality"))
    score = lambda d: {r.doc_id: r.score for r in toxicity.score_toxicity(d.drop("toxic").withColumn("figure", F.lit("own")), labels).collect()}
    scores = score(docs)
    assert all((s >= 0.3) == (i % 5 == 0) for i, s in scores.items())
    # The order of rows and the number of tasks change nothing.
    assert score(docs.orderBy(F.col("doc_id").desc()).repartition(7)) == pytest.approx(scores, abs=1e-12)
    odd = toxicity.score_toxicity(_docs(spark, ODD_TEXTS), labels.limit(0)).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(11)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(200)]
    junk = [" ".join(w + "%%%" for w in t.split()) for t in prose[:20]]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(list(enumerate(prose[20:] + junk)), SCHEMA)).collect()}
    assert all((found[i].p_good >= 0.5) == (i < 180) for i in found)
    text = "a b c d e x a b c d e\nline\nline\n \n \n#é"
    row = quality.text_features(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (14, 21, 1, 1, 10)
    assert quality.judge_quality(_docs(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert quality.judge_quality(_docs(spark, ODD_TEXTS).limit(0)).count() == 0


def test_token_counts_match_greedy_matching(spark):
    rng = random.Random(13)
    pieces = list({"".join(rng.choices("▁abc", k=rng.randrange(1, 5))) for _ in range(40)})
    matcher = token_counts.LongestMatch(pieces)

    def greedy(word):
        rest, n = "▁" + word, 0
        while rest:
            size = max((len(p) for p in pieces if rest.startswith(p)), default=0)
            n += 1 if size else len(rest[0].encode())
            rest = rest[size or 1 :]
        return n

    for _ in range(3000):
        word = "".join(rng.choices("abcé", k=rng.randrange(9)))
        assert matcher.count(word) == greedy(word), word
    assert [r.n_tokens for r in token_counts.count_tokens(_docs(spark, [None, "", "a b"]), ["▁a", "▁", "b"]).collect()] == [0, 0, 3]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return transducer.load_model(os.path.join(folder, "piece_bpe_32k.model"))


def test_token_ids_equal_those_of_the_library(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD_TEXTS + ["  a   b ", "日本é😀\x00", "aaaaaaaaaaa", "a▁b", "\n\n x\ty", " " * 30 + "x", "=====----" * 9, "The unbelievable, the quick!"]
    rows = transducer.encode_texts(_docs(spark, texts), model).collect()
    assert [r.ids for r in rows] == [None if t is None else library.encode(t) for t in texts]
    assert [r.round_trip for r in rows] == [None if t is None else True for t in texts]


def test_decoding_gives_the_texts_back(spark, model):
    texts = ODD_TEXTS + ["日本é😀", "Ελληνικά κείμενα", "русский  текст", "a\nb\tc"]
    coded = transducer.encode_texts(_docs(spark, texts), model)
    found = transducer.decode_ids(coded.withColumn("own", F.lit(1)), model, keep=("doc_id", "own")).collect()
    assert [(r.doc_id, r.text, r.own) for r in found] == [(i, t, 1) for i, t in zip(_ids(len(texts)), texts)]


def test_no_documents_give_no_rows(spark, model):
    none = _docs(spark, ["x"], source="s", lang="en", n_chars=1).limit(0)
    benchmark = spark.createDataFrame([(1, "one two. three")], "item_id long, text string")
    results = [
        line_dedup.dedup_lines(none), near_dedup.near_duplicates(none), suffix_dedup.remove_repeated_strings(none),
        language_id.identify_language(none, language_id.language_dictionaries(none)), decontamination.find_leaks(none, benchmark),
        transducer.encode_texts(none, model), lz_dedup.remove_repeated_sequences(none), token_counts.count_tokens(none, ["▁a"]),
        toxicity.score_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic"))), quality.judge_quality(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_unigram_paths_are_the_lightest():
    pieces = {"a": 0, "b": 1, "ab": 2, "abb": 3, "bb": 4}
    scores = {0: -1.0, 1: -2.0, 2: -2.5, 3: -9.0, 4: -1.5}
    machine = transducer.PieceTransducer(pieces, scores, list(range(10, 266)), transducer.UNIGRAM)
    assert machine.path("abb") == [0, 4]
    assert machine.path("abé") == [2, 10 + 0xC3, 10 + 0xA9]
