"""Corpus operators against brute force, round trips and planted cases, with odd rows. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import decontamination, exact_dedup, html_text, language_id, mixing, near_dedup, ngram_lm, quality, toxicity, warc

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, name string, score double"


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(count))


def edited(text: str, places: int) -> str:
    words = text.split()
    for k in range(places):
        words[(k + 1) * len(words) // (places + 1)] = f"new{k}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 9000)
    base = prose(2, 200)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (6, long), (7, long), (8, long + "x"), (9, base), (10, edited(base, 2)),
            (11, edited(base, 40)), (12, prose(3, 60)), (13, "One"), (14, "Zürich été"), (12, prose(3, 60)), (None, "nobody's"), (None, "one")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", True, "n", 0.5) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_equal_grouping_by_text(docs, nothing, texts):
    got = exact_dedup.exact_duplicates(docs).collect()
    groups: dict[str, list] = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    want = sorted((str(i), str(max((x for x in g if x is not None), default=None)), len(g)) for g in groups.values() for i in g)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_frequent_blocks_are_named_apart(spark):
    table = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("value"))
    names = table.join(exact_dedup.named(table, "value", 6000), "id")
    assert names.select("value", "name").distinct().count() == names.select("name").distinct().count() == 2001


def test_near_duplicates_equal_brute_force(docs, nothing, texts):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_dedup.near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in rows} == label
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_members_that_miss_the_pivot_are_still_linked(spark):
    # 1 and 2 are both unlike 0 but like each other; blocks are compared in full
    sets = {0: range(0, 100), 1: range(50, 150), 2: range(52, 152)}
    table = spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "doc_id long, shingles array<long>")
    pairs = spark.createDataFrame([(0, 1, 100, False), (0, 2, 100, False)], "pivot long, doc_id long, n int, linked boolean")
    assert {tuple(sorted(r)) for r in near_dedup.compared_in_blocks(pairs, table, 85).collect()} == {(1, 2)}


def test_components_follow_chains(spark):
    links = spark.range(30).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(50, 40)], "a long, b long"))
    assert {tuple(r) for r in near_dedup.components(links).collect()} == {(k, 0) for k in range(31)} | {(40, 40), (50, 40)}


def test_benchmark_items_are_found_inside_long_texts(spark, nothing):
    item = prose(5, 40)
    items = spark.createDataFrame([(1, item), (2, prose(6, 30)), (3, None), (4, "two words")], "item_id long, text string")
    inside = f"{prose(7, 30_000)} {item.upper()} {prose(8, 10)}"
    table = spark.createDataFrame([(1, inside), (2, prose(9, 50)), (3, edited(item, 1)), (4, None), (5, item)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(table, items).collect()}
    assert set(found) == {(1, 1), (3, 1), (5, 1)} and found[(1, 1)] == 1.0
    assert decontamination.contained_items(nothing, items).count() == 0
    assert decontamination.contained_items(table, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_wherever_they_stand(spark):
    short = [f"{prose(k + 300, 1 + k % 8)} q{k}" for k in range(160)]
    items = spark.createDataFrame([*enumerate(short), (999, " "), (998, "never there")], "item_id long, text string")
    table = spark.createDataFrame([(k, f"{prose(k, 50 + k)} {t} {prose(k + 900, 50)}") for k, t in enumerate(short)] + [(900, short[0]), (901, "")], "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(table, items).collect())
    assert found == [(k, k, 1.0) for k in range(160)] + [(900, 0, 1.0)]


def test_language_is_learned_and_letterless_texts_are_undetermined(spark, docs):
    speak = lambda k: " ".join(random.Random(k).choice(["sun", "moon", "star"] if k % 2 else ["nube", "cielo", "viento"]) for _ in range(20))
    labelled = spark.createDataFrame([(k, speak(k), "aa" if k % 2 else "bb") for k in range(60)] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    pieces = sorted({w[i:j] for w in ("▁sun", "▁moon", "▁star", "▁nube", "▁cielo", "▁viento") for i in range(len(w)) for j in range(i + 1, min(len(w), i + 5) + 1)})
    model = language_id.fit(labelled, pieces)
    rows = spark.createDataFrame([(1, "moon moon"), (2, "Viento, cielo"), (3, "12 !"), (4, None), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.with_language(rows, model).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in language_id.with_language(docs, model).collect())


def test_forward_sums_all_segmentations():
    segmenter = language_id.Segmenter(["a", "ab", "b"])
    chances = language_id.np.array([[0.5], [0.2], [0.3], [0.01], [0.0]])
    total = language_id.forward(segmenter.spans(language_id.letter_codes(["ab", "b"])), chances, 2)
    assert total[0, 2, 0] == pytest.approx(0.2 + 0.5 * 0.3) and total[1, 1, 0] == pytest.approx(0.3)


def test_long_words_are_segmented_whole():
    rng = random.Random(5)
    pieces = ["a", "b", "ab", "ba", "bab", "abba", "aabbaabb", "▁", "▁ab"]
    chances = language_id.np.array([[rng.random(), rng.random()] for _ in pieces] + [[0.01, 0.02], [0, 0]]) / 4
    word = language_id.START + "".join(rng.choice("aaabbbc") for _ in range(700))
    sums = [[1.0], [1.0]]  # made up for the test: both languages, with plain floats
    for end in range(1, len(word) + 1):
        for k, s in enumerate(sums):
            one = word[end - 1] if word[end - 1] in pieces else None
            s.append(s[end - 1] * (0 if one else chances[-2][k]) + sum(s[end - len(p)] * chances[j][k] for j, p in enumerate(pieces) if len(p) <= end and word.endswith(p, 0, end)))
            if end % 100 == 0:
                s[-20:] = [x * 2.0**200 for x in s[-20:]]
    want = [math.log(s[-1]) - 200 * (len(word) // 100) * math.log(2) for s in sums]
    segmenter = language_id.Segmenter(pieces)
    assert language_id.long_word(segmenter, chances, word) == pytest.approx(want, rel=1e-9)
    model = language_id.LanguageModel(["x", "y"], pieces, chances)
    values = model._values(segmenter, [word[1:61], word[1:], "12", ""])
    short = language_id.forward(segmenter.spans(language_id.letter_codes([word[:61]])), chances, 61)[0, 61]
    assert values[0, 1:] == pytest.approx(language_id.np.log(short)) and values[1, 1:] == pytest.approx(want) and not values[2:].any()


def insulting(k: int) -> str:
    return f"{prose(k, 30)} {'vilezz ' * (k % 2)}{prose(k + 500, 30)}"


def tidy(k: int) -> str:
    return prose(k, 60) if k % 2 else f"{prose(k, 30)} {prose(k + 500, 30).upper().replace(' ', '!! ')}"


@pytest.mark.parametrize("module, add, label, text", [(toxicity, toxicity.with_toxicity, "toxic", insulting), (quality, quality.with_quality, "quality", tidy)])
def test_classifiers_separate_planted_classes(spark, docs, module, add, label, text):
    table = spark.createDataFrame([(k, text(k), k % 2) for k in range(300)] + [(900, None, 1)], f"doc_id long, text string, {label} int")
    model = module.fit(table.where("doc_id < 200 or doc_id = 900"))
    rows = add(table.where("doc_id between 200 and 299"), model).collect()
    assert sum((r.score >= 0.5) == (r[label] == 1) for r in rows) >= 95
    assert all(0 <= r.score <= 1 for r in add(docs, model).collect())
    assert all(0 <= r.score <= 1 for r in add(docs, module.fit(table.limit(0))).collect())


def test_insults_show_behind_new_beginnings(spark, docs):
    table = spark.createDataFrame([(k, insulting(k), k % 2) for k in range(200)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table)
    ratios, _ = model.word_ratios(["vilezz", "ultravilezz", "qvilezz", "xilezz", "ultraban", "ban"])
    assert min(ratios[:4]) > 2 > 1 > max(ratios[4:])


def test_rates_meet_targets(spark, nothing):
    table = spark.createDataFrame([(k, ("eee nnn " if k % 4 else "ooo www ") * 20) for k in range(400)] + [(990, None), (991, "")], "doc_id long, text string")
    labelled = table.where("doc_id < 100").select("doc_id", F.when(F.col("doc_id") % 4 > 0, "e").otherwise("o").alias("domain"))
    rows = mixing.mix(table, labelled, {"e": 0.5, "o": 0.5}, least=1.0).collect()
    tokens = {d: sum(r.n_tokens * r.rate * r.chances[d] for r in rows) for d in "eo"}
    assert len(rows) == 402 and tokens["e"] == pytest.approx(tokens["o"], rel=0.01) and min(r.rate for r in rows) >= 1
    assert {r.rate for r in mixing.mix(table, labelled.limit(0)).collect()} == {1.0}
    assert mixing.mix(nothing, labelled).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://www.b.example/x?q=1", "<p>é</p>"), (2, "https://a.example/", "<p>é</p>"), (3, None, None), (4, "", ""), (5, "http://[bad", "z" * 100_000), (None, "x y", "w")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures, directory = warc.archive(table)
    rows = {r.page_id: r for r in warc.read_records(captures).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), None: ("response", None)}
    assert bytes(rows[5].payload) == b"z" * 100_000 and rows[2].payload_bytes == 9
    wanted = spark.createDataFrame([("example,b)/x?q=1",), ("example,none)/",)], "url_key string")
    assert [r.page_id for r in warc.find_captures(wanted, directory).collect()] == [1]


def test_main_text_without_site_furniture(spark):
    pages = spark.createDataFrame([(k, f"<title>t</title><nav><a href=/>Home</a></nav><article><h1>{prose(k, 5)}</h1><p>{prose(k + 50, 60)} &amp;  <b>more</b>.<p>{prose(k + 80, 40)}.</article>"
                                       "<script>var a='<p>no</p>'</script><footer>&copy; us</footer>") for k in range(40)] + [(90, None), (91, ""), (92, "<nav>only</nav>")], "page_id long, html string")
    rows = {r.page_id: r for r in html_text.with_main_text(pages, html_text.fit(pages)).collect()}
    want = {k: f"{prose(k, 5)}\n{prose(k + 50, 60)} & more.\n{prose(k + 80, 40)}." for k in range(40)}
    assert sum(rows[k].text == want[k] for k in want) >= 38
    assert rows[90].text == rows[91].text == "" and rows[1].n_chars == len(rows[1].text)


def test_long_articles_keep_every_paragraph(spark):
    paragraphs = [prose(k, 3 + k % 60) + "." for k in range(60)]
    article = "<h1>Title</h1>" + "".join(f"<p>{p}" for p in paragraphs)
    html = f"<html><body><nav><ul><li><a href='/'>home</a></li></ul></nav><article>{article}</article><footer>about us</footer></body></html>"
    pages = spark.createDataFrame([(k, html) for k in range(3)], "page_id long, html string")
    texts = {r.text for r in html_text.with_main_text(pages, html_text.fit(pages)).collect()}
    assert texts == {"\n".join(["Title", *paragraphs])}


def test_language_model_adds_up(spark, nothing):
    table = spark.createDataFrame([(k, "a b a b c") for k in range(5)] + [(9, None), (10, "B")], "doc_id long, text string")
    trie = ngram_lm.fit(table)
    tokens, words = 5 * 6 + 1 + 2, 4
    row = ngram_lm.with_scores(spark.createDataFrame([(1, "a zz")], "doc_id long, text string"), trie).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 2, tokens)
    ask = spark.createDataFrame([(k, f"a {w}") for k, w in enumerate(["a", "b", "c", "zz"])], "doc_id long, text string")
    alone = {"a": 10, "b": 11, "c": 5, "zz": 0}
    share = (10 - ngram_lm.DISCOUNT) / 10  # after a there is always b
    first = (alone["a"] + 1) / (tokens + words + 1)
    for r, w in zip(ngram_lm.with_scores(ask.where("doc_id < 2"), trie).orderBy("doc_id").collect(), ["a", "b"]):
        p = share * (w == "b") + (1 - share) * (alone[w] + 1) / (tokens + words + 1)
        after = r.score - ngram_lm.np.log10(first) - ngram_lm.np.log10(p)
        assert after < 0 and r.n_known == 3
    assert ngram_lm.with_scores(table, ngram_lm.fit(nothing)).count() == 7


def test_language_model_counts_every_run_of_three_words(spark):
    texts = [prose(k, 30) for k in range(20)] + ["once seen here"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [Counter(tuple(t[k : k + n]) for t in ([*x.split(), None] for x in texts) for k in range(len(t) - n + 1)) for n in (1, 2, 3)]

    def chance(run):
        if len(run) == 1:
            return (runs[0][run] + 1) / (runs[0].total() + len(runs[0]) + 1)
        after = [c for r, c in runs[len(run) - 1].items() if r[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        return (max(runs[len(run) - 1][run] - 0.75, 0) + 0.75 * len(after) * chance(run[1:])) / sum(after)

    ask = ["once seen here", "seen here", texts[3], f"{texts[4]} unheard {texts[5]}", "once seen", ""]
    rows = ngram_lm.with_scores(spark.createDataFrame(list(enumerate(ask)), "doc_id long, text string"), ngram_lm.fit(table)).collect()
    for row in rows:
        words = [*ask[row.doc_id].split(), None]
        want = sum(math.log10(chance(tuple(words[max(0, k - 2) : k + 1]))) for k in range(len(words)))
        assert row.score == pytest.approx(want, rel=1e-9)


def test_language_model_is_the_same_in_many_files(spark):
    texts = [f"{prose(k, 20)} the " + " the ".join(prose(k + 50, 12).split()) for k in range(12)]  # half of the words are equal
    table = spark.createDataFrame(list(enumerate([*texts, None, "the the the"])), "doc_id long, text string")
    whole, cut = ngram_lm.fit(table), ngram_lm.fit(table, run_tokens=20)
    assert len(cut.starts) > 20 and len(cut.split) and not len(whole.split)
    one, other = ([r.score for r in ngram_lm.with_scores(table, t).orderBy("doc_id").collect()] for t in (whole, cut))
    assert one == pytest.approx(other, rel=1e-12)


@pytest.mark.parametrize("count, top", [(0, 1), (1, 1), (1, 2**61), (63, 64), (64, 64), (3000, 3100), (3000, 2**40), (70_000, 2**61)])
def test_codes_find_every_number_and_no_other(count, top):
    numbers = sorted({random.Random(k).randrange(top) for k in range(count)})
    array = ngram_lm.np.array(numbers, "u8")
    codes = ngram_lm.EliasFano(ngram_lm.elias_fano(array))
    assert codes.find(array).tolist() == list(range(len(numbers)))
    near = sorted({n + d for n in numbers for d in (-1, 1) if n + d >= 0} - set(numbers))
    assert set(codes.find(ngram_lm.np.array([*near, top + 5], "u8")).tolist()) == {-1}


def test_quantised_probabilities_are_close():
    values = ngram_lm.np.random.default_rng(1).random(200_000) ** 4 + 1e-9
    parts = ngram_lm.quantised("p", values)
    assert len(parts["p_book"]) <= ngram_lm.LEVELS
    assert parts["p_book"][parts["p_code"]] == pytest.approx(values, rel=5e-4)


def test_pipeline_drops_planted_documents_and_keeps_clean_ones(spark, tmp_path):
    item = prose(77, 40)
    clean = [(k, prose(k + 1000, 80), "aa", "s", 1) for k in range(150)]
    toxic = [(k, f"{prose(k + 5000, 40)} vilezz {prose(k, 5)} vilezz", "aa", "s", 1) for k in range(200, 300)]
    odd = [(400, clean[3][1], "aa", "s", 1), (401, edited(clean[5][1], 1), "aa", "s", 1), (402, f"{prose(3, 100)} {item}", "aa", "s", 1), (403, None, None, None, None)]
    shared = [(None, prose(61, 80), "aa", "s", 1), (None, prose(62, 80), "aa", "s", 1), (404, prose(63, 80), "aa", "s", 1), (404, prose(64, 80), "aa", "s", 1),
              (404, edited(clean[7][1], 1), "aa", "s", 1), (404, clean[8][1], "aa", "s", 1), (404, f"{prose(65, 80)} {item}", "aa", "s", 1), (None, clean[9][1], "aa", "s", 1)]
    spark.createDataFrame(clean + toxic + odd + shared, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, int(r[0] >= 200)) for r in clean[:120] + toxic[:80]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = Counter((r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    want = [r for r in clean if r[0] not in (3, 8)] + [odd[0], odd[3], *shared[:4], shared[5]]
    assert left == Counter((r[0], r[1]) for r in want)


@pytest.mark.parametrize("start, end", [("<html><head><title>t</title></head><body>", "</body></html>"), ("<html><head><title>t</title><body>", ""), ("<head><meta charset=x><title>t</title>", "")])
def test_pages_may_leave_out_optional_tags(start, end):
    page = f"{start}<article><p>One.<p>Two &amp; more.</article>{end}"
    assert [text for _, text, _ in html_text.blocks_of(page)] == ["One.", "Two & more."]


def test_targets_that_cannot_be_met_are_warned_of(spark):
    table = spark.createDataFrame([(k, "eee nnn ooo www " * 20) for k in range(40)], "doc_id long, text string")
    labelled = table.select("doc_id", F.when(F.col("doc_id") % 2 > 0, "e").otherwise("o").alias("domain"))
    with pytest.warns(UserWarning, match="missed"):
        assert mixing.mix(table, labelled, {"e": 0.9, "o": 0.1}).count() == 40


def test_near_duplicates_broadcast_no_table_of_documents(spark, capsys):
    """Candidate pairs are small on disk, but a broadcast would gather all of them on the driver."""
    classes = spark.createDataFrame([(k, [k % 3 + j for j in range(2 * near_dedup.HALVES)]) for k in range(20)], "doc_id long, halves array<long>")
    pairs = near_dedup.bucket_pairs(classes)
    pairs.explain()
    assert {tuple(r) for r in pairs.collect()} == {(k % 3, k) for k in range(3, 20)}
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
