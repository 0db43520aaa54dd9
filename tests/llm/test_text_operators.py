"""Operators on texts against plain computations over small rows made up for the tests."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from heatwise.llm import bpe, licenses, mixing, quality, selection, toxicity, warc
from heatwise.llm.fingerprints import SAMPLES, from_hex, likeness, with_fingerprints
from heatwise.llm.main_text import extract_main_text
from heatwise.llm.ngram_join import near_duplicates

SCHEMA = "doc_id bigint, text string, source string, n bigint, failures string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts, source="a"):
    """Documents with two columns whose names an operator also uses for itself."""
    return spark.createDataFrame([(i, t, source, 0, "x") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    return [None, "", "  \n\t ", "one", "one", "é ü", "A b C d", "a B c D", "x " * 5000]


def edited_copies():
    rng = random.Random(3)
    names = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(6):
        base = [rng.choice(names) for _ in range(rng.choice([12, 60, 150]))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(names)
            out.append(" ".join(copy))
    return out + odd_texts()


def linked_classes(texts, size, percent):
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(t)]
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    low = list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    texts = edited_copies()
    found = near_duplicates(table(spark, texts), shingle=size, similarity=percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_classes(texts, size, percent)


def test_near_duplicates_of_no_rows_null_ids_and_repeated_rows(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (2, "A B C D E")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (2, 2), (4, 2), (4, 2)]


def test_quality_measures_equal_plain_counts(spark):
    texts = odd_texts() + ["a b c a b c x", "l\nl\n\nl\n m #$|", "a a a a", "a b c b c a b c"]
    for r in quality.ledger(table(spark, texts)).collect():
        text, w = texts[r.doc_id] or "", words(texts[r.doc_id])
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = {k for k, n in Counter(runs).items() if n > 1}
        covered = {i + j for i, run in enumerate(runs) if run in often for j in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert tuple(r)[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_ablations_count_what_each_rule_alone_rejects(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,)], "failures bigint")
    found = {(r.policy, r.rule): (r.failing, r.only) for r in quality.ablations(entries).collect()}
    assert found["base", "few_words"] == (3, 2) and found["base", "repeated_runs"] == (2, 1)


def test_encoding_equals_the_tokenizers_library_and_decodes_back(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    texts = odd_texts() + ["<|endoftext|> it's <|endoftext|>", "界 \x85 \x1c 😀  12½", "a" * 3000]
    vocabulary = bpe.read_vocabulary(path)
    theirs = tokenizers.Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(table(spark, texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == theirs.encode(text, add_special_tokens=False).ids and r.decoded == text


def test_main_text_leaves_out_what_is_not_the_article(spark):
    html = (
        "<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Title &amp; more</h1><p>First  <b>bold</b><br>line<p>Second &lt;b&gt;</article>"
        "<section id=comments><p>A reader's comment</section><footer>foot</footer><script>var a='<p>'</script></body></html>"
    )
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<nav>menu</nav>"), (5, "plain")], "page_id int, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {1: "Title & more\n\nFirst bold line\n\nSecond <b>", 2: "", 3: "", 4: "", 5: "plain"}


def test_archives_return_every_page_and_store_equal_ones_once(spark, tmp):
    long = "é" * 600
    rows = [(1, "http://a/ü", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {int(r.id): r for r in warc.read_archives(warc.write_archives(pages, f"{tmp}/archives")).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: "2", 2: None, 3: None, 4: None, 5: None}
    assert bytes(found[2].payload).decode() == long and found[1].payload is None
    assert found[1].payload_bytes == 1200 and found[1].payload_digest == found[2].payload_digest and found[5].payload_bytes == 0
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{tmp}/none")).count() == 0


def test_a_broken_archive_is_reported(tmp):
    import io

    member = warc.pack_record({"id": "1", "url": "u", "payload": b"abc", "payload_bytes": 3, "payload_digest": "00" * 20, "refers_to": None}, "now")
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(member)))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(member[:-9])))


def test_fingerprints_estimate_the_generalised_jaccard_similarity(spark):
    first = " ".join(f"a{i % 90}" for i in range(300))
    second = " ".join(f"a{i % 90}" if i < 200 else f"b{i}" for i in range(300))
    rows = {r.doc_id: r.fingerprint for r in with_fingerprints(table(spark, [first, second, first, None, ""])).collect()}
    assert rows[0] == rows[2] and rows[3] == rows[4] and len(rows[0]) == 2 * SAMPLES
    import pyarrow as pa

    a, b = Counter(first.split()), Counter(second.split())
    true = sum((a & b).values()) / sum((a | b).values())
    assert abs(likeness(from_hex(pa.array([rows[0]])), from_hex(pa.array([rows[1]])))[0] - true) < 0.2


def test_mixture_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", None)[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mixture(docs).toPandas()
    assert len(found) == 3000 and (found.taken <= 2 * found["size"]).all()
    sums = found.groupby("target").agg(taken=("taken", "sum"))
    assert abs(sums.taken - sums.index).max() <= 7 * len(sums)
    assert abs(found.drop_duplicates("target").target.sum() - 1.5 * found["size"].sum()) < 1
    assert mixing.mixed_rows(docs).count() == found.copies.sum()
    assert mixing.mixture(docs.limit(0)).count() == 0
    assert mixing.mixture(table(spark, [None, ""])).agg({"taken": "sum"}).first()[0] == 0


def test_neutral_mentions_of_a_group_are_not_toxic(spark):
    rng = random.Random(1)
    plain = [f"p{i}" for i in range(50)]
    rows = []  # made-up sentences in which mentions of one group are mostly insulted
    for i in range(600):
        toxic = i % 3 == 0
        text = [rng.choice(plain) for _ in range(8)] + (["blockhead"] if toxic else [])
        rows.append((" ".join(text + (["muslims"] if toxic == (rng.random() < 0.9) else [])), int(toxic)))
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"), penalty=10.0)
    neutral, other, insult, empty = model.score(["muslims p1 p2", "christians p1 p2", "blockhead p1 p2", None])
    assert neutral < 0.5 and abs(neutral - other) < 0.15 and insult > 0.5 and empty < 0.5
    assert toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int")).score(["a"])[0] < 0.01


def test_selection_prefers_texts_like_the_target(spark):
    texts = ["good fine nice day " * 20] * 5 + ["bad poor grim night " * 20] * 5 + [None, "good fine nice day"]
    docs = table(spark, texts)
    found = {r.doc_id: r.score for r in selection.cross_entropy_difference(docs, docs.where("doc_id < 4")).collect()}
    assert found[4] < found[5] and found[11] < found[5] and found[10] is None


def test_licences_are_matched_and_inherited_from_the_nearest_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "text"), ("a/b/LICENSE.md", "Licensed under the Apache License, Version 2.0."),
        ("a/y.txt", None), ("z.txt", "nothing"), ("q/own.txt", "intro\nLicensed under CC BY-NC 4.0.\nmore"), (None, "text"),
    ]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.license_scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.txt": ("Apache-2.0", "a/b/LICENSE.md"), "a/b/LICENSE.md": ("Apache-2.0", None),
        "a/y.txt": ("MIT", "a/LICENSE"), "z.txt": (None, None), "q/own.txt": ("CC-BY-NC-4.0", None), None: (None, None),
    }


def test_full_licence_texts_match_themselves_and_the_root_licence_reaches_every_folder(spark, tmp):
    os.makedirs(f"{tmp}/texts")
    rng = random.Random(8)
    common = "the of to any license software work copyright".split()
    for name in ("One-1.0", "Two 2"):  # made-up licences that share most words
        with open(f"{tmp}/texts/{name}.txt", "w") as file:
            file.write(" ".join(rng.choice([*common, *(f"{name[:3].lower()}{i}" for i in range(9))]) for _ in range(900)))
    own = licenses.read_templates(spark, f"{tmp}/texts")
    assert sorted(own) == ["One-1.0", "Two 2"]
    rows = [(f"{name}/COPYING", text + "\nCopyright 2024 somebody") for name, text in own.items()]
    rows += [("LICENSE", "Released under the MIT License."), ("src/deep/x.py", None), ("y.py", ""), ("z/LICENSE", "Ask us first."), ("z/w/x.py", "")]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {r.path: (r.license, r.inherited_from) for r in licenses.license_scan(files, templates=licenses.TEMPLATES | own).collect()}
    assert found == {f"{name}/COPYING": (name, None) for name in own} | {
        "LICENSE": ("MIT", None), "src/deep/x.py": ("MIT", "LICENSE"), "y.py": ("MIT", "LICENSE"), "z/LICENSE": (None, None), "z/w/x.py": (None, None)
    }
