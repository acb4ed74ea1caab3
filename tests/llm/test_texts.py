"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm import bpe, labelled, languages, mixing, ngram_join, quality, repeats, sharding, toxicity

EMPTY = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_text(rng: random.Random, size: int) -> str:
    return "".join(rng.choice("abcdefg hé") for _ in range(size))


def edited_copies(seed: int) -> list[tuple[int, str | None]]:
    """Groups of made-up texts that differ in a few words, with short, blank and null ones."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t")]
    for size in (1, 2, 3, 5, 12, 15, 30, 80, 200) * 6:
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[rng.choice(words)], [copy[at], rng.choice(words)]])
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    return rows


def brute_groups(rows, width: int, percent: int) -> set[tuple[int, int, int]]:
    """(id, set size, smallest linked id) by comparing all pairs that share a shingle."""
    sets, holders, parent = {}, defaultdict(list), {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        parent[i] = i

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i in sorted(sets):
        for j, n in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
        for s in sets[i]:
            holders[s].append(i)
    return {(i, len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(spark, width, percent):
    rows = edited_copies(width)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.similar_groups(df, width, percent).collect()} == brute_groups(rows, width, percent)


def test_sliced_clusters_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 500)
    rows = edited_copies(9)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.similar_groups(df, 3, 90).collect()} == brute_groups(rows, 3, 90)


@pytest.mark.parametrize("most", [1, 3])
def test_joined_up_clusters_lose_no_link(spark, monkeypatch, most):
    monkeypatch.setattr(ngram_join, "MOST_ALIKE", most)
    rows = edited_copies(9)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.similar_groups(df, 3, 90).collect()} == brute_groups(rows, 3, 90)


def test_texts_that_share_passages_are_not_chained_up(spark):
    # Made-up texts, each with half of its words from the one before.
    rows = [(k, " ".join(f"w{w}" for w in range(k * 50, k * 50 + 100))) for k in range(400)]
    found = ngram_join._candidates(spark.createDataFrame(rows, "doc_id long, text string"), "text", 5, 80)
    assert 2 <= found.groupBy("cluster").count().agg(F.max("count")).first()[0] <= 3


def test_one_per_group_keeps_columns_and_one_row(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(5, text, 1), (3, text + " more", 2), (3, text + " more", 2), (None, "other words here", 3), (8, None, 4), (9, None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node long")
    kept = ngram_join.one_per_group(df, width=5, percent=80)
    assert kept.columns == df.columns
    assert sorted(kept.collect(), key=str) == sorted([(3, text + " more", 2), (None, "other words here", 3), (8, None, 4), (9, None, 5)], key=str)


def test_encoders_that_outlive_a_task_keep_more_words(monkeypatch, tmp_path):
    alphabet = bpe.byte_alphabet()
    (tmp_path / "bytes.json").write_text(json.dumps({"model": {"vocab": {c: b for c, b in alphabet.items()}, "merges": []}}))
    words = [f"w{k}" for k in range(100)]
    monkeypatch.setattr(bpe, "MAX_KEPT", 1_000_000)
    kept, brief = bpe.kept_encoder(str(tmp_path / "bytes.json")), bpe.load_encoder(str(tmp_path / "bytes.json"), 1_000)
    for encoder in (kept, brief):
        assert list(encoder.encode([" ".join(words)])) == [(",".join(str(b) for b in " ".join(words).encode()), " ".join(words).encode())]
        list(encoder.encode(["other"]))
    assert " w" in kept.ids and " w" not in brief.ids


def brute_removal(rows, length: int = 200) -> set[tuple]:
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = set()
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.add((i, len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def repeated_rows() -> list[tuple[int, str | None]]:
    """Made-up texts around shared passages, periodic texts, exact copies, null and empty texts."""
    rng = random.Random(5)
    passages = [random_text(rng, rng.randint(150, 900)) for _ in range(8)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "a" * 600), (3, "a" * 199), (4, "ab" * 150), (5, "xyz" * 200)]
    for _ in range(60):
        text = random_text(rng, rng.randint(0, 400))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            start = rng.randint(0, len(passage) // 2)
            text += passage[start:rng.randint(start, len(passage))] + random_text(rng, rng.randint(0, 250))
        rows.append((len(rows), text))
    return rows + [(len(rows) + k, rows[20][1]) for k in range(4)]


@pytest.mark.parametrize("bucket_rows", [repeats.BUCKET_ROWS, 1])
def test_repeat_removal_matches_all_windows(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", bucket_rows)
    rows = repeated_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in repeats.removal_digests(df).collect()} == brute_removal(rows)


def test_long_texts_are_sampled_in_pieces(monkeypatch):
    text = random_text(random.Random(2), 9000).encode()
    h = pa.array([1], pa.int64())
    whole = repeats.text_suffixes(pa.array([text.decode()]), h, 200)
    monkeypatch.setattr(repeats, "PIECE", 1500)
    assert [a.tolist() for a in repeats.text_suffixes(pa.array([text.decode()]), h, 200)] == [a.tolist() for a in whole]


def test_texts_without_repeats_keep_their_columns(spark):
    shared = "".join(chr(97 + (k * k + k // 7) % 26) for k in range(300))
    df = spark.createDataFrame([(1, "one " + shared, "x"), (2, shared + " two", "y"), (3, None, None)], "doc_id long, text string, row string")
    got = sorted(map(tuple, repeats.without_repeats(df).collect()))
    assert repeats.without_repeats(df).columns == df.columns
    assert got == [(1, "one ", "x"), (2, " two", "y"), (3, None, None)]


ODD_TEXTS = [None, "", " ", "plain words", "don't we'll", "日本語 text", "<|endoftext|> and <|endof", "é" * 90, "-" * 200,
             "a\r\n\r\n  b\t\tc", "12345 6.78", "x" * 3000, "​  odd　space"]


def test_encoding_matches_the_tokenizers_library(spark, vocabulary):
    known = Tokenizer.from_file(vocabulary)
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    encoded = bpe.encode_documents(df, vocabulary)
    want = {i: known.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, vocabulary).collect()} == {
        i: known.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in bpe.token_digests(df, vocabulary).collect()} == {
        (i, len(ids), digest(",".join(map(str, ids))), digest(known.decode(ids, skip_special_tokens=False))) for i, ids in want.items()}


def test_shards_fit_and_hold_every_row(spark):
    rng = random.Random(1)
    rows = [(k, "x" * rng.randint(0, 900)) for k in range(400)] + [(7, "same" * 50)] * 300 + [(None, None), (9999, "y" * 30_000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 20_000).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in got) == Counter((i, len(t or "")) for i, t in rows)
    sizes = Counter()
    for r in got:
        assert len(r.shard) == r.shard_bits
        sizes[r.shard] += r.n_bytes
    assert sorted(sizes.values())[-1] == 30_000 and sorted(sizes.values())[-2] <= 20_000
    names = sorted(s for s in sizes if len(s) < 64)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # A bucket is only split if it was too large.
    assert all(sum(n for s, n in sizes.items() if s.startswith(name[:-1]) and len(s) < 64) > 20_000 for name in names if name)


def labelled_docs(spark):
    """Made-up documents: label 1 for those with a made-up insult, also in disguise; and some in capitals."""
    rng = random.Random(4)
    words = ["river", "stone", "window", "garden", "letter", "morning", "paper", "silver"]
    insults = ["grumblehead", "GRUMBLEHEADS", "grumbl3h3ad", "grumblеhead"]  # the last has a Cyrillic letter
    rows = []
    for k in range(600):
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))]
        toxic, good = k % 5 == 0, k % 4 != 0
        if toxic:
            text.insert(rng.randrange(len(text)), insults[k // 5 % 4])
        rows.append((k, " ".join(text) if good else " ".join(text).upper() + "!!", int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def held_out_errors(docs, scored, label: str, fold: int, folds: int) -> float:
    joined = scored.join(docs.select("doc_id", label), "doc_id").where(labelled.held_out("doc_id", folds, fold))
    return joined.agg(F.avg(F.abs(F.col(label) - (F.col("score") > 0.5).cast("int")))).first()[0]


def test_toxicity_sees_through_disguises(spark):
    docs = labelled_docs(spark)
    train = labelled.training_texts(docs, docs.select("doc_id", "toxic"), "toxic", 3, 1, 500)
    lexicon = toxicity.fit_lexicon(train)
    assert held_out_errors(docs, toxicity.score_column(docs, lexicon, "text", ["doc_id"]), "toxic", 1, 3) < 0.01
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!" * 5000)], "doc_id long, text string")
    assert all(0 <= r.score < 0.2 for r in toxicity.score_column(odd, lexicon, "text", ["doc_id"]).collect())


def test_exception_phrases_take_the_weight_back():
    lexicon = toxicity.Lexicon({" clown": 3.0}, {" clown fish ": -3.0})
    score = lambda text: toxicity.density(text, lexicon.automaton(), toxicity.Folder())
    assert score("a clown fish swims") == 0 and score("you cl0wn") > 1


def test_quality_on_held_out_documents(spark):
    docs = labelled_docs(spark)
    train = labelled.training_texts(docs, docs.select("doc_id", "quality"), "quality", 5, 0, 500)
    model = quality.fit_documents(train)
    assert held_out_errors(docs, quality.score_column(docs, model, "text", ["doc_id"]), "quality", 0, 5) < 0.05


def test_classifiers_without_labels_give_a_constant(spark):
    docs = labelled_docs(spark).limit(5)
    none = labelled.training_texts(docs, docs.select("doc_id", "toxic").limit(0), "toxic", 3, 1, 500)
    assert {r.score for r in toxicity.score_column(docs, toxicity.fit_lexicon(none), "text", ["doc_id"]).collect()} == {0.5}
    assert {r.score for r in quality.score_column(docs, quality.fit_documents(none), "text", ["doc_id"]).collect()} == {0.5}


def language_docs(spark):
    en, de = "the river and the morning with this letter ", "der fluss und die straße mit diesem brief "
    rows = [(k, (en if k % 2 else de) * (k % 5 + 1), "en" if k % 2 else "de", "s1", 1) for k in range(60)]
    return spark.createDataFrame(rows, EMPTY)


def test_languages_of_pages_and_documents(spark):
    docs = language_docs(spark)
    model = languages.fit_text_model(languages.training_texts(docs, 50))
    page = '<html lang="{}"><script>the the</script><body>{}</body></html>'
    pages = spark.createDataFrame(
        [(1, "http://a.example/x", page.format("de", "der fluss und die straße"), "h"), (2, "http://a.example/y", page.format("de", "the river and this letter"), "h"),
         (3, None, None, "h"), (4, "odd", "12 34 --", "h")], "page_id long, url string, html string, host string")
    found = {r.page_id: (r.language, r.accepted) for r in languages.identify_pages(pages, model).collect()}
    assert found == {1: ("de", True), 2: ("en", True), 3: ("und", False), 4: ("und", False)}
    junk = spark.createDataFrame([(900, None, None, None, None), (901, "123 456", "en", "s1", 7)], EMPTY)
    kept = languages.keep_identified(docs.unionByName(junk), model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_mix_reaches_the_targets(spark):
    docs = labelled_docs(spark)
    train = docs.select("text", (1 - F.col("quality")).alias("label"))
    rates = mixing.document_rates(docs.unionByName(spark.createDataFrame([(None, None, 0, 0)], docs.schema)), train, [0.9, 0.1])
    expected = [F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[k]) for k in range(2)]
    good, poor = rates.agg(*expected).first()
    assert rates.count() == 601 and abs(good / (good + poor) - 0.9) < 0.005 and rates.where("rate < 0").isEmpty()
    mixed = mixing.mixed_documents(docs, train, [0.9, 0.1])
    assert mixed.columns == docs.columns
    assert mixed.where("quality = 1").count() == docs.where("quality = 1").count() > 4 * mixed.where("quality = 0").count()


def test_scarce_domains_do_not_shrink_the_mix(spark):
    docs = labelled_docs(spark)
    good, few = docs.where("quality = 1"), docs.where("quality = 0").limit(2)
    # No label for the last two domains, two documents of the last one, and no labels at all.
    for corpus, train in ((good, good), (good.unionByName(few), good.unionByName(few)), (docs, docs.limit(0))):
        train = train.select("text", F.when(F.col("quality") == 0, 2).otherwise(0).alias("label"))
        assert mixing.mixed_documents(corpus, train, [0.8, 0.1, 0.1]).count() == corpus.count()


def test_targets_keep_the_first_domain_whole():
    assert mixing.target_tokens([0.5, 0.3, 0.2], [0.8, 0.1, 0.1]) == pytest.approx([0.5, 0.0625, 0.0625])
    assert mixing.target_tokens([0.8, 0.2, 0.0], [0.8, 0.1, 0.1]) == pytest.approx([0.8, 0.8 / 9, 0])


def test_capitals_at_the_start_of_a_word_do_not_matter(spark):
    words = spark.createDataFrame([("Word",), ("word",), ("WORD",), ("",)], "w string")
    first, second, capitals, none = (r[0] for r in words.select(mixing._word_class(F.col("w"))).collect())
    assert first == second != capitals and none is None


def test_mix_that_misses_its_target_warns(spark):
    # Made-up documents that are all alike, so no rates can change their mix.
    docs = spark.createDataFrame([(k, "same words", k % 2) for k in range(20)], "doc_id long, text string, label int")
    with pytest.warns(UserWarning, match="off its target"):
        mixing.document_rates(docs, docs.select("text", "label"), [0.9, 0.1])


def test_shards_fit_beyond_the_first_directory(spark, monkeypatch):
    monkeypatch.setattr(sharding, "DIRECTORY_BITS", 2)
    docs = spark.createDataFrame([(k, "x" * 100) for k in range(3000)], "doc_id long, text string")
    shards = sharding.assign_shards(docs, 1000).groupBy("shard", "shard_bits").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in shards) == 3000 and max(r.size for r in shards) <= 1000
    names = sorted(r.shard for r in shards)
    assert all(len(r.shard) == r.shard_bits for r in shards) and not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_toxicity_learns_words_of_other_scripts(spark):
    # Made-up texts; the first word or sign of each pair stands for an insult.
    for bad, good in (("дурень", "погода"), ("أحمق", "جميل"), ("笨", "好")):
        rows = [(k, f"{bad if k % 2 else good} {k}", k % 2) for k in range(60)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
        scored = toxicity.score_column(docs, toxicity.fit_lexicon(docs.select("text", "label")), "text", ["label"]).collect()
        assert min(r.score for r in scored if r.label) > 0.8 > 0.2 > max(r.score for r in scored if not r.label)


@pytest.mark.parametrize("job", [
    lambda d, v: ngram_join.similar_groups(d, 3, 90), lambda d, v: ngram_join.one_per_group(d, 5, 80), lambda d, v: repeats.removal_digests(d),
    lambda d, v: repeats.without_repeats(d), lambda d, v: bpe.token_digests(d, v), lambda d, v: sharding.assign_shards(d, 1000),
    lambda d, v: mixing.document_rates(d, d.select("text", F.lit(0).alias("label")), [0.5, 0.5]),
    lambda d, v: languages.keep_identified(d, languages.fit_text_model(languages.training_texts(d, 10)))])
def test_empty_tables_give_empty_results(spark, vocabulary, job):
    assert job(spark.createDataFrame([], EMPTY), vocabulary).count() == 0


@pytest.mark.parametrize("size", [1, 5, 33, 200, 1000, 5000])
def test_parities_rule_out_other_sets_but_no_link(size):
    rng = np.random.default_rng(6)
    sets, origin = [], []
    for k in range(4):
        base = rng.integers(0, 2 ** 63, size).astype(np.uint64)
        for change in (0, 1, size // 10, size // 6, size // 2):
            sets.append(np.unique(np.r_[base[change:], rng.integers(0, 2 ** 63, change).astype(np.uint64)]))
            origin.append(k)
    sizes, bits = np.array([len(s) for s in sets]), [ngram_join.parities(s) for s in sets]
    for side in (np.zeros(len(sets)), np.arange(len(sets)) % 2):
        groups = ngram_join.Groups(len(sets))
        for a, b in ngram_join.like_pairs(bits, sizes, side, 80):
            groups.link(a, b)
            assert size < 33 or origin[a] == origin[b]
        for a, b in ngram_join.linked_pairs(sets, side, 80):
            assert groups.of[a] == groups.of[b]
