"""The corpus operators against plain versions on small, made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from wordcast.llm import (chat, decontamination, html_text, line_frequency, mixing, placement,
                          simhash, token_counts, toxicity, warc)
from wordcast.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts, near and exact copies, null, empty and very long ones."""
    rng = random.Random(5)
    found = [words(rng, rng.randint(1, 80)) for _ in range(60)]
    long = words(rng, 4000)
    found += [found[3]] * 5 + [long, long + " end", long + " x y", None, "",
                               "  \n ", "one", "ONE"]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", [None, "a", "b"][i % 3], len(text or "")) for i, text in
            enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_docs(spark):
    """Nulls in every column, a repeated row, and columns that operators use inside."""
    rows = [(None, None, None, None, None), (1, "some text here", "en", "a", 14),
            (1, "some text here", "en", "a", 14), (2, "", None, None, 0)]
    df = spark.createDataFrame(rows, DOCS)
    return df.selectExpr("*", "1 as kept", "2 as cut", "3 as epochs", "4 as print", "5 as hash",
                         "6 as slot", "7 as size", "8 as target")


def test_all_filters_take_odd_and_empty_tables(spark):
    odd = odd_docs(spark)
    benchmark = spark.createDataFrame([(1, None), (2, "a b")], "item_id long, text string")
    for run in (lambda df: line_frequency.cleaned_documents(df, least_words=1),
                simhash.without_near_duplicates, mixing.mixed_documents,
                lambda df: decontamination.without_benchmark(df, benchmark)):
        assert run(odd).columns == odd.columns
        run(odd).collect()
        assert run(odd.limit(0)).count() == 0
    assert placement.place(odd, ["x", "y"]).count() == 4
    assert simhash.without_near_duplicates(odd).where("doc_id = 1").count() == 1


def test_filters_return_clashing_columns_unchanged(spark):
    # Names that the operators use for columns of their own.
    names = ["_row_a", "_row_b", "_size", "_key", "_copy", "_boilerplate", "_number", "print",
             "other.columns", "hash"]
    docs = spark.createDataFrame([(i, f"{i} some words of text here", "en", "a", 20, *range(i, i + 10))
                                  for i in range(0, 60, 20)],
                                 DOCS + "".join(f", `{name}` int" for name in names))
    benchmark = spark.createDataFrame([(1, "other words than those of the documents")],
                                      "item_id long, text string")
    for run in (lambda df: line_frequency.cleaned_documents(df, least_words=1),
                simhash.without_near_duplicates, mixing.mixed_documents,
                lambda df: decontamination.without_benchmark(df, benchmark)):
        found = run(docs)
        assert found.columns == docs.columns and found.count()
        assert {tuple(row) for row in found.collect()} <= {tuple(row) for row in docs.collect()}


def test_mix_reaches_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randint(0, 30)), "en", source, 0)
            for source, n in ((None, 300), ("a", 100), ("b", 900)) for i in range(n)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).toPandas()
    total = mixed["size"].sum()
    parts = mixed.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert abs(parts["target"].sum() - 1.5 * total) < 1
    assert (abs(parts["taken"] - parts["target"]) <= 30).all()
    assert (parts["target"] <= 2 * parts.index + 1e-6).all()
    assert (mixed["taken"] <= 2 * mixed["size"]).all()


def test_repeated_words_match_a_plain_count():
    rng = random.Random(3)
    for _ in range(200):
        text = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 25))]
        windows = [tuple(text[i:i + 5]) for i in range(len(text) - 4)]
        counts = collections.Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        assert line_frequency.repeated_words(text) == len(inside)


def test_windows_are_numbered_alike_for_small_and_large_vocabularies(monkeypatch):
    rng = random.Random(6)
    steps = []
    numbered = line_frequency._numbered
    monkeypatch.setattr(line_frequency, "_numbered",
                        lambda *pair: steps.append(1) or numbered(*pair))
    for size in (3, 6000, 7000):
        text = [b"%d" % i for i in range(size)] * 2 + [b"%d" % rng.randrange(3) for _ in range(50)]
        windows = [tuple(text[i:i + 5]) for i in range(len(text) - 4)]
        counts = collections.Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        steps.clear()
        assert line_frequency.repeated_words(text) == len(inside)
        # Only numbers that would not fit into 64 bits are made in steps.
        assert bool(steps) == (size == 7000)


def test_lines_are_measured_without_a_search_for_each_word(spark, capsys):
    # Made-up texts with odd white space, one-word, empty and long lines.
    texts = [None, "", "\n\n  \n", " A\t\tb  c\r\n\x0b12 3x\x0c \n\u00a0 \u05e9",
             "\u0391\u03a3 7\n\u0391\u03a3.", "one\ntwo words\n", "a b c d e f g h i j k l m\r\n \r a"]

    def hashed(*parts):
        seed = 42
        for part in parts:
            data = part.encode() if isinstance(part, str) else part.to_bytes(
                4, "little", signed=True)
            seed = xxhash.xxh64(data, seed=seed).intdigest()
        return seed - (seed >> 63 << 64)

    def plain(line):
        line = re.sub("[0-9]+", "0", re.sub(r"\s+", " ", line.lower(), flags=re.ASCII)).strip(" ")
        parts = line.split(" ") if line else []
        some = min(5, max(1, len(parts) // 2))
        return (hashed(line), hashed(5, " ".join(parts[:some])),
                hashed(-5, " ".join(parts[-some:])), len(parts))

    df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        line_frequency.measured_lines(F.col("text")).alias("lines"))
    found = [row.lines and [tuple(line) for line in row.lines] for row in df.collect()]
    assert found == [None if text is None else [*map(plain, text.split("\n"))] for text in texts]
    capsys.readouterr()
    df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_lines_shared_by_many_documents_are_removed(spark):
    rng = random.Random(4)
    menu = "home about contact"
    rows = [(i, f"{menu}\n{words(rng, 30)}", "en", "h", 0) for i in range(20)]
    rows += [(100 + i, "exact copy of one text of ten words in all\nok", "en", "h", 0)
             for i in range(20)]
    rows.append((200, "\n".join([menu] * 9 + ["two words"]), "en", "h", 0))
    kept = {row.doc_id: row.text for row in line_frequency.cleaned_documents(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert set(kept) == {*range(20), *range(100, 120)}
    assert not any(menu in text for text in kept.values())


def near_copies(rng, copies, lines, line_words):
    """Copies of one text, each with a word changed in two of its lines."""
    text = [words(rng, line_words).split() for _ in range(lines)]
    for _ in range(copies):
        changed = [list(line) for line in text]
        for line in rng.sample(changed, 2):
            line[rng.randrange(line_words)] = "changed" + words(rng, 1)
        yield "\n".join(map(" ".join, changed))


def test_near_copies_are_not_boilerplate_but_their_menu_is(spark):
    rng = random.Random(9)
    menu = "home\nabout us\ncontact"
    copies = list(near_copies(rng, 30, 8, 15))
    rows = [(i, f"{menu}\n{text}", "en", "h", 0) for i, text in enumerate(copies)]
    rows += [(100 + i, f"{menu}\n{words(rng, 30)}", "en", "h", 0) for i in range(20)]
    kept = {row.doc_id: row.text for row in line_frequency.cleaned_documents(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: kept.get(i) for i in range(30)} == dict(enumerate(copies))
    assert len(kept) == 50 and not any("about us" in text for text in kept.values())


def test_long_lines_are_removed_too(spark):
    rng = random.Random(11)
    notice = words(rng, 60)
    rows = [(i, f"{words(rng, 70)}\n{notice}", "en", "h", 0) for i in range(20)]
    # Near copies with long lines, of which deduplication keeps one.
    copies = list(near_copies(rng, 30, 3, 100))
    rows += [(100 + i, text, "en", "h", 0) for i, text in enumerate(copies)]
    kept = {row.doc_id: row.text for row in line_frequency.cleaned_documents(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {i: text.removesuffix(f"\n{notice}") for i, text, *_ in rows}


def test_the_limit_for_lines_grows_with_the_host(spark):
    rng = random.Random(10)
    rows = [(i, ("read more\n" if i < 15 else "") + words(rng, 20), "en", host, 0)
            for host, n in (("small", 20), ("large", 800)) for i in range(n)]
    found = line_frequency.judge_documents(spark.createDataFrame(rows, DOCS)).where(
        "boilerplate_words > 0")
    assert found.count() == 15


def plain_fingerprint(text, size=4):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i:i + size]) for i in range(max(1, len(parts) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles] if parts else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = [plain_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {row.doc_id: (row.fingerprint, row.component_id)
             for row in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


@pytest.mark.parametrize("distance", [3, 4])
def test_near_links_join_what_all_pairs_join(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for start in prints[:20]:
        for _ in range(4):
            near = start
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                near ^= 1 << bit
            prints.append(near)
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    roots = {x: x for x in signed}
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = {x: new if r == old else r for x, r in roots.items()}
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "p long"), distance)
    found = {row.node: row.root for row in connected_components(links).collect()}
    linked = collections.Counter(roots.values())
    assert found == {x: r for x, r in roots.items() if linked[r] > 1}


def test_crowded_cells_are_split_without_losing_links(spark):
    rng = random.Random(12)
    start = rng.getrandbits(63)
    prints = sorted({start ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
                     for _ in range(150)})
    roots = {x: x for x in prints}
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = {x: new if r == old else r for x, r in roots.items()}
    table = spark.createDataFrame([(x,) for x in prints], "p long")
    variants = collections.Counter()
    for low_bits, cell, print_ in simhash.cells_of(table, 4, 16, most=3000).collect():
        left = 2 - ((cell ^ print_ >> low_bits) & (1 << 64) - 1).bit_count()
        variants[low_bits, cell] += sum(math.comb(low_bits, n) for n in range(left + 1))
    assert max(variants.values()) <= 3000 and len({low_bits for low_bits, _ in variants}) > 1
    assert sum(variants.values()) == 2081 * len(prints)
    found = {row.node: row.root for row in connected_components(
        simhash.near_links(table, 4, most=3000)).collect()}
    linked = collections.Counter(roots.values())
    assert found == {x: r for x, r in roots.items() if linked[r] > 1}


def test_links_do_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(13)
    start = rng.getrandbits(63)
    prints = sorted({start ^ 1 << a ^ 1 << b for a in range(0, 40, 3) for b in range(1, 40, 3)})
    found = []
    for _ in range(3):
        rng.shuffle(prints)
        table = spark.createDataFrame([(x,) for x in prints], "p long")
        found.append({tuple(row) for row in simhash.near_links(table, 4).collect()})
    assert found[0] == found[1] == found[2]


def test_lookup_table_is_even_and_stable():
    names = placement.shard_names(10)
    table = placement.lookup_table(names, 1009)
    counts = collections.Counter(table.tolist())
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = placement.lookup_table(names[:9], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * 1009
    with pytest.raises(ValueError):
        placement.lookup_table(names, 1000)


def test_reordered_passages_are_found(spark):
    rng = random.Random(6)
    item = words(rng, 40).split()
    moved = " ".join(item[20:] + ["between"] + item[:20]).upper()
    rows = [(1, f"{words(rng, 50)} {moved}, {words(rng, 9)}", "en", "a", 0),
            (2, words(rng, 300), "en", "a", 0), (3, " ".join(item[:12]), "en", "a", 0)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short")],
                                      "item_id long, text string")
    found = decontamination.tile_benchmark(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.tiles) for r in found] == [(1, 7, 40, 2)]


def test_tiling_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(14)
    phrase = words(rng, 7)  # in every item and document
    items = {i: f"{phrase} {words(rng, rng.randint(0, 40))}" for i in range(25)}
    items |= {100: "two words", 101: "one", 102: None, 103: "x y z", 104: phrase}
    texts = {}
    for i in range(60):
        parts = [words(rng, 20), phrase]
        for item in rng.sample(range(25), 2):
            cut = items[item].split()
            at, size = rng.randrange(len(cut)), rng.randint(3, 40)
            parts += [" ".join(cut[at:at + size]), words(rng, 3)]
        texts[i] = " ".join([*parts, rng.choice(["one", "two words", "two", "x y", "x y z"])])
    wanted = {}
    for i, text in texts.items():
        for item, given in items.items():
            own = decontamination.words_of(given)
            tiles = own and decontamination.greedy_tiles(
                own, [decontamination.words_of(text)], min(5, len(own)))
            if own and sum(tiles) >= 0.5 * len(own):
                wanted[i, item] = (len(own), sum(tiles))
    docs = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in texts.items()], DOCS)
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.tile_benchmark(docs, table).collect()
    assert {(r.doc_id, r.item_id): (r.item_words, r.covered_words) for r in found} == wanted
    assert len(found) == len(wanted) and {100, 101, 103} <= {item for _, item in wanted}


def test_token_counts_of_all_prefixes_match_the_library(texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = token_counts.PrefixCounter(model)
    rng = random.Random(7)
    odd = ["".join(rng.choices("ab  e\u2581\n\t<s>/éß漢😀the", k=20)) for _ in range(300)]
    for text in [*odd, *(t[:200] for t in texts if t)]:
        plain = [len(counter.library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == plain
        fits = max(i for i, n in enumerate(plain) if n <= 5)
        assert list(counter.count_and_fit([text, None], 5)) == [(plain[-1], fits), (0, 0)]


def test_token_counts_of_long_words_and_odd_tables(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = token_counts.PrefixCounter(model).library
    rng = random.Random(11)
    long = ["".join(rng.choices("abcdé漢😀\0", k=n)) for n in (62, 63, 64, 900)] + [" " * 200]
    rows = list(enumerate([*texts, *long, *long]))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in token_counts.count_tokens(table, model, limit=100).collect()}
    for i, text in rows:
        assert found[i].n_tokens == len(library.encode(text or ""))
        assert found[i].n_bytes == len((text or "").encode())
        assert found[i].over_limit == (found[i].n_tokens > 100)
    assert token_counts.count_tokens(table.limit(0), model).count() == 0


def test_archives_give_every_page_back(spark, tmp_path):
    big = "<p>é" * 600
    pages = [(1, "http://b/", big), (2, "http://a/", big), (3, None, None), (4, "http://a/", "x"),
             (5, "http://c/ d\n", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    sums = []
    for name in ("one", "two"):
        folder = str(tmp_path / name)
        manifest = warc.write_pages(table.repartition(3), folder, shards=2, roll_bytes=300)
        sums.append(sorted((r.file, r.sha1) for r in manifest.collect()))
        rows = {r.page_id: r for r in warc.read_pages(spark, folder).collect()}
    assert sums[0] == sums[1] and len(sums[0]) > 2
    for page, _, html in pages:
        data = (html or "").encode()
        assert rows[page].payload_bytes == len(data)
        assert rows[page].payload_digest == hashlib.sha1(data).hexdigest()
    assert (rows[1].record_type, rows[1].refers_to) == ("revisit", 2)
    assert rows[2].payload == big and rows[4].refers_to is None


def test_shards_grow_with_the_bytes(spark, tmp_path):
    rng = random.Random(5)
    pages = [(i, f"http://{rng.randrange(50)}/", "y" * rng.choice([0, 10, 900, 5000]))
             for i in range(300)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_pages(table, str(tmp_path), shards=2, shard_bytes=8000)
    total = sum(len(html) + 500 for _, _, html in pages)
    shards = -(-total // 8000)
    plain, before = collections.Counter(), 0
    for _, _, html in sorted(pages, key=lambda page: (page[1], page[0])):
        plain[before * shards // total] += 1
        before += len(html) + 500
    # Shards in which no page begins are left out and the others numbered on.
    assert [r.records for r in manifest.orderBy("file").collect()] == [
        plain[shard] for shard in sorted(plain)]
    read = warc.read_pages(spark, str(tmp_path))
    assert read.rdd.getNumPartitions() > 8
    assert sorted(r.page_id for r in read.select("page_id").collect()) == list(range(300))


def test_archive_of_an_empty_table(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_pages(table, str(tmp_path)).count() == 0
    assert warc.read_pages(spark, str(tmp_path)).count() == 0
    assert warc.address("s3a://bucket/pages") == "s3://bucket/pages"
    assert warc.address("file:///tmp/pages") == "/tmp/pages"


def test_main_text_of_unseen_example_pages(spark):
    trees = html_text.train(spark, pages=300)
    rng, hits, given, wanted = random.Random(99), 0, 0, 0
    for _ in range(150):
        page = html_text.example_page(rng)
        blocks = [node.text() for node in html_text.parse(page)]
        want = collections.Counter(b.replace(html_text.MAIN + " ", "") for b in blocks
                                   if html_text.MAIN in b)
        got = collections.Counter(html_text.main_text(
            page.replace(html_text.MAIN + " ", ""), trees).split("\n\n"))
        hits, given, wanted = (hits + (want & got).total(), given + got.total(),
                               wanted + want.total())
    assert hits > 0.93 * given and hits > 0.95 * wanted
    assert html_text.main_text(None, trees) == ""


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    # "grumblefink" stands in for an insult; it is made up for the test.
    rows = [(words(rng, 40) + (" grumblefink" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    classifier = toxicity.train(spark.createDataFrame(rows[:300], "text string, label int"))
    right = sum((classifier.score(text) >= 0.7) == bool(label) for text, label in rows[300:])
    assert right >= 97
    assert 0 <= classifier.score(None) <= 1


def test_conversations_read_back_and_share_their_beginnings(spark):
    # Made-up turns; some hold the template's own control strings.
    tricky = "\\</s>\n[INST] ok [/INST]\\"
    rows = [(c, t, role, text) for c, last in ((1, "x"), (2, "y"), (3, tricky))
            for t, (role, text) in enumerate([("user", tricky), ("assistant", "hello"),
                                              ("user", last), ("assistant", None)])]
    rows.append((4, 0, None, "alone"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    formatted, ends = chat.format_conversations(table, ranks)
    # The shared beginning, three endings, and the conversation on its own.
    assert formatted.count() == 5
    back = {r.conv_id: r for r in chat.read_conversations(formatted, ends, ranks).collect()}
    for conv in (1, 2, 3, 4):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert back[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert back[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
