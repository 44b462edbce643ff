"""Operators on documents against plain counts over small tables."""

import collections
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest

from flowwatch.llm import (
    decontaminate,
    line_dedup,
    lm_scores,
    ngram_join,
    packing,
    quality_rules,
    secrets,
    shared,
    token_counts,
    tokens,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_quality_measures(odd_docs, no_docs):
    done = quality_rules.judged(odd_docs).select("doc.text", "n_words", "n_repeat_words", "n_dup_lines", "kept").collect()
    assert len(done) == odd_docs.count()
    for row in done:
        found = WORD.findall(row.text or "")
        windows = collections.Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        again = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(found), len(again))
    kept = quality_rules.passing(odd_docs)
    assert kept.columns == odd_docs.columns and {row.doc_id for row in kept.collect()} == {None, 7}
    assert quality_rules.passing(no_docs).count() == 0


def test_clean_texts_in_other_scripts_pass(spark):
    """Made-up sentences in Russian and Greek, and one without any function word."""
    texts = {1: "Мы вчера долго гуляли по старому городу и потом пили чай у реки, где было тихо и светло до самого вечера, а дети играли рядом.",
             2: "Το πρωί πήγαμε στην αγορά και αγοράσαμε ψωμί, ελιές και τυρί, και μετά καθίσαμε στη θάλασσα μέχρι το βράδυ με φίλους από το χωριό.",
             3: " ".join(f"wort{chr(97 + i)}" for i in range(26))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert {row.doc_id for row in quality_rules.passing(docs).collect()} == {1, 2}


def test_secrets_match_plain_patterns(spark, odd_docs):
    kinds = {kind.name: kind for kind in secrets.KINDS if kind.name in secrets.BASE_KINDS}
    rng = random.Random(2)
    # Made-up credentials and fragments of them in random order.
    parts = ["token", "=", ": ", "'", "secret", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f6789", "dead", " ", "İ", "api_key", "x"]
    for _ in range(2_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        plain = sorted((m.start(), n, m.end()) for n, (name, kind) in enumerate(kinds.items())
                       for m in kind.pattern.finditer(text) if len(m[kind.group]) >= kind.least)
        names = list(kinds)
        assert [s for s in secrets.find_spans(text) if s[0] in kinds] == [(names[n], a, b) for a, n, b in plain]
    assert secrets.scan_texts(odd_docs).count() == odd_docs.count()


def test_token_with_right_checksum_only():
    body = "a1B2c3D4e5" * 3  # made up
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = secrets.BASE62[digit] + digits
    assert secrets.find_spans(f"x ghp_{body}{digits}!")[-1][0] == "code_host"
    wrong = "0" if digits[-1] != "0" else "1"
    assert all(s[0] != "code_host" for s in secrets.find_spans(f"ghp_{body}{digits[:-1]}{wrong}"))


def test_counts_after_edits_equal_counts_of_new_text(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 16)
    rng = random.Random(4)

    def count(text):
        return len(tokens.token_ids(text, vocabulary))

    for _ in range(400):
        text = "".join(rng.choice(["a", "bc", " ", " ", "\n", "'s", "9", ".", "é", " "]) for _ in range(rng.randint(0, 200)))
        tree = token_counts.CountTree.of(text, count)
        assert tree.total == count(text)
        at = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 4)))
        edits = [(a, b, rng.choice(["", " ", "x y", "\n"])) for a, b in zip(at[::2], at[1::2], strict=True)]
        plain, done = [], 0
        for start, end, new in edits:
            plain += [text[done:start], new]
            done = end
        new, _ = tree.edited(text, edits, count)
        assert new == "".join([*plain, text[done:]]) and tree.total == count(new)


def test_counted_rows(odd_docs, no_docs, vocabulary):
    rows = token_counts.counted(odd_docs, vocabulary, token_counts.personal_data).collect()
    assert len(rows) == odd_docs.count() and min(row.n_tokens for row in rows) == 0
    assert token_counts.counted(no_docs, vocabulary, token_counts.personal_data).count() == 0


def test_ngram_join(spark, odd_docs, no_docs):
    rng = random.Random(6)
    base = [str(rng.randint(0, 10**9)) for _ in range(300)]
    texts = {100: " ".join(base), 101: " ".join(base[:-5]), 102: " ".join(base[5:]).upper(), 103: " ".join(base[150:])}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = collections.defaultdict(set)
    for row in ngram_join.joined(docs).collect():
        found[row.id].add((row.n_shingles, row.component_id))
    assert found[100] == {(296, 100)} and found[101] == {(291, 100)} and found[102] == {(291, 100)} and found[103] == {(146, 103)}
    assert found[2] == {(0, 2)} and found[3] == {(0, 3)} and {component for _, component in found[7]} == {1}
    assert ngram_join.without_copies(docs).where("doc_id >= 100").count() == 2
    clashing = docs.selectExpr("doc_id", "text", "1 AS of", "2 AS key", "3 AS id", "4 AS text_key")
    assert ngram_join.without_copies(clashing).columns == clashing.columns
    assert ngram_join.joined(no_docs).count() == 0


def test_partial_overlaps_add_up(monkeypatch):
    monkeypatch.setattr(ngram_join, "FRAGMENT", 7)
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 60))).astype(np.uint64) for _ in range(60)]
    links = ngram_join.linked(sets[:30], sets[30:])
    for i, a in enumerate(sets[:30]):
        for j, b in enumerate(sets[30:]):
            assert links[i, j] == (100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)))


def test_benchmark_passages(spark, odd_docs, no_docs):
    rng = random.Random(8)

    def text(n):
        return [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)]

    items = [(i, " ".join(text(n))) for i, n in enumerate((14, 3, 10, 25, 0))] + [(9, None), (2, "AX bY")]
    docs = [(i, "-".join(text(40)) + ("," + rng.choice(items[:4])[1].upper() if i % 2 else "")) for i in range(40)]
    spans = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    docs_df = spark.createDataFrame(docs, "doc_id int, text string")
    items_df = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.matched(docs_df, items_df).selectExpr("doc.doc_id", f"{decontaminate.HIT_WORDS} AS n_hit").collect()
    for doc, hits in found:
        own, hit = spans.findall(docs[doc][1].translate(LOWER)), set()
        for _, item in items:
            of = spans.findall((item or "").translate(LOWER))
            size = min(10, len(of))
            for i in range(len(own) - size + 1 if size else 0):
                if any(own[i : i + size] == of[j : j + size] for j in range(len(of) - size + 1)):
                    hit.update(range(i, i + size))
        assert hits == len(hit)
    clean = decontaminate.clean(odd_docs, items_df)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert decontaminate.clean(no_docs, items_df.where("false")).count() == 0


def test_packing_keeps_every_id_once(odd_docs, no_docs, vocabulary):
    pieces = packing.packed(odd_docs.where("doc_id > 1"), vocabulary).toPandas()
    texts = {row.doc_id: row.text for row in odd_docs.where("doc_id > 1").collect()}
    for doc, own in pieces.groupby("doc_id"):
        ids = b"".join(own.sort_values("start").ids.map(bytes))
        assert ids == np.append(tokens.token_ids(texts[doc], vocabulary), np.uint32(0)).tobytes()
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = (placed.offset + placed.length).groupby(placed.sequence_id).shift(fill_value=0)
    assert (placed.offset == ends).all()
    full = placed.groupby("sequence_id").length.sum()
    assert (full.iloc[:-1] == packing.LENGTH).all() and full.iloc[-1] <= packing.LENGTH
    assert packing.packed(no_docs, vocabulary).count() == 0


def test_what_earlier_shards_owe_is_carried_over_all_runs(spark, monkeypatch):
    monkeypatch.setattr(packing, "RUN", 3)
    rng = random.Random(1)
    totals = [(shard, source, float(rng.randint(1, 900))) for shard in range(11) for source in ("a", "", None) if rng.random() < 0.8]
    shares = {"a": 0.5, "": 0.2, None: 0.3}
    found = packing.balances(spark.createDataFrame(totals, "shard long, source string, tokens double"),
                             spark.createDataFrame(list(shares.items()), "source string, share double")).collect()
    assert {(r.for_shard, r.source): (r.share, round(r.owed, 6)) for r in found} == {
        (shard, source): (shares[source], round(
            shares[source] * sum(n for s, _, n in totals if s < shard) - sum(n for s, k, n in totals if s < shard and k == source), 6))
        for shard, source, _ in totals}


def test_null_and_empty_sources_have_shares_of_their_own(spark, vocabulary):
    docs = spark.createDataFrame([(i, "a b c d " * 900, (None, "")[i % 2]) for i in range(8)], "doc_id int, text string, source string")
    shares = spark.createDataFrame([(None, 0.5), ("", 0.5)], "source string, share double")
    pieces = packing.packed(docs, vocabulary, shares).toPandas()
    full = pieces[pieces.sequence_id < pieces.sequence_id.max()].assign(null=pieces.source.isna())
    assert (full.groupby(["sequence_id", "null"]).length.sum() == packing.LENGTH // 2).all()


def test_deal_follows_the_mixture():
    queues, shares = {"a": 60_000, "b": 30_000, "c": 10_000}, {"a": 0.6, "b": 0.3, "c": 0.1}
    served = collections.Counter()
    for source, take, sequence, _ in packing.deal(queues, shares, {}):
        served[source] += take
        total = sum(served.values())
        assert all(abs(served[s] - share * total) <= 2 * packing.QUANTUM for s, share in shares.items()), sequence
    assert served == queues


def test_ids_equal_those_of_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    other.encode_special_tokens = True
    for text in ("", "It's 9 o'clock.\n\n  Go on", "été <|endoftext|> x"):
        assert tokens.token_ids(text, vocabulary).tolist() == other.encode(text, add_special_tokens=False).ids


def test_language_model_scores(odd_docs, no_docs):
    texts = [row.text for row in odd_docs.collect()]
    alone = collections.Counter(w for text in texts for w in words(text))
    pairs = collections.Counter(p for text in texts for own in [words(text)] for p in zip(own, own[1:], strict=False))
    plain = []
    for own in map(words, texts):
        chances = [pairs[a, b] / alone[a] if a and pairs[a, b] >= 2 else 0.4 * alone[b] / alone.total()
                   for a, b in zip([None, *own], own, strict=False)]
        plain.append((len(own), round(float(np.mean(np.log10(chances))), 3) if own else None))
    found = [(row.n_words, round(row.score, 3) if row.n_words else None) for row in lm_scores.scored(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(plain, key=str)
    assert lm_scores.scored(no_docs).count() == 0


@pytest.mark.parametrize("order", [1, 3])
def test_language_model_of_any_order(spark, order):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(12))) for _ in range(30)]
    counts = collections.Counter(
        tuple(own[i : i + n]) for own in map(str.split, texts) for n in range(1, order + 1) for i in range(len(own) - n + 1))
    corpus = sum(len(text.split()) for text in texts)

    def chance(gram):
        if len(gram) == 1:
            return counts[gram] / corpus
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= 2 else 0.4 * chance(gram[1:])

    def score(own):
        logs = []
        for i in range(len(own)):
            gram = tuple(own[max(0, i - order + 1) : i + 1])
            # The first words of a text have no long n-gram and back off for each word that is missing.
            logs.append(np.log10(chance(gram) * 0.4 ** (order - len(gram))))
        return np.mean(logs) if logs else np.nan

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.id: row.score if row.n_words else np.nan for row in lm_scores.scored(docs, order).collect()}
    np.testing.assert_allclose([found[i] for i in range(30)], [score(text.split()) for text in texts])


def test_repeated_passages_go_and_set_phrases_stay(spark, odd_docs, no_docs):
    rng = random.Random(9)

    def line():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(9)) + "."

    passage, phrase = "\n".join(line() for _ in range(12)), "All rights reserved by the town."
    docs = [(i, "\n".join([phrase, *(line() for _ in range(20)), passage, line()]), "kept") for i in range(6)]
    df = spark.createDataFrame(docs, "doc_id int, text string, cuts string")
    done = {row.doc_id: row for row in line_dedup.without_repeats(df).collect()}
    assert done[0].text == docs[0][1] and all(row.cuts == "kept" for row in done.values())
    for i in range(1, 6):
        gone = len(docs[i][1].split()) - len(done[i].text.split())
        assert gone == len(passage.split()) and done[i].text.startswith(phrase)
    same = line_dedup.without_repeats(odd_docs)
    assert same.columns == odd_docs.columns and same.count() == odd_docs.count()
    assert line_dedup.without_repeats(no_docs).count() == 0


def test_every_repeated_run_of_lines_goes(spark):
    rng = random.Random(4)

    def line(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) + "."

    # One long line, two sentences, and lines of mixed lengths that end in a short one.
    for passage in (line(25), f"{line(30)} {line(30)}", "\n".join(map(line, (3, 18, 7, 12, 4)))):
        docs = [(i, "\n".join([*(line(9) for _ in range(12)), passage, *(line(9) for _ in range(3))])) for i in range(20)]
        done = line_dedup.without_repeats(spark.createDataFrame(docs, "doc_id int, text string")).collect()
        assert [row.doc_id for row in done if passage in row.text] == [0]
        assert {len(row.text.split()) for row in done if row.doc_id} == {15 * 9}


def test_only_near_copies_of_one_document_keep_repeated_passages(spark):
    rng = random.Random(5)

    def line(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)) + "."

    a, b, c = ("\n".join(line(10) for _ in range(10)) for _ in range(3))
    own = line(25)
    texts = [a, b, c, f"{a}\n{own}", f"{a}\n{b}\n{c}", f"{a}\n{line(5)}", a]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    done = {row.doc_id: row.text for row in line_dedup.without_repeats(df).collect()}
    # A notice with own words and a text put together from others lose what is repeated; near copies wait for the join.
    assert [done[i].strip() for i in range(7)] == [a, b, c, own, "", texts[5], a]


@pytest.mark.parametrize("text", ["", "a", "a b c d", "a b c d e"])
def test_short_texts_have_one_shingle(text):
    assert len(ngram_join.shingles(text)) == bool(text)


def test_whole_pipeline(spark, tmp_path):
    """Every stage does its work on made-up documents, and clean ones reach the sequences whole."""
    import corpus_pipeline

    rng = random.Random(12)

    def prose(n):
        return " ".join(" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(8)) + " of the land." for _ in range(n))

    clean, leak, notice = [prose(8) for _ in range(5)], prose(3), prose(6)
    texts = [*clean, clean[0], "$$$ ### " * 40, f"{prose(6)} {leak}", f"{prose(9)} {notice}", f"{prose(9)} {notice}"]
    docs = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(pieces.doc_id) == {0, 1, 2, 3, 4, 8, 9}
    tokens_of = pieces.groupby("doc_id").length.sum()
    assert (tokens_of == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert tokens_of[9] < 0.7 * tokens_of[8]


def test_a_passing_step_leaves_no_files(spark):
    with shared.stored_meanwhile(spark.range(3), "few-rows") as rows:
        file = Path(rows.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and rows.count() == 3
    assert not file.parent.exists()
