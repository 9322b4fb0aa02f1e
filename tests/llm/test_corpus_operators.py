"""Each corpus operator against a plain version of the same rule, on small rows made up for the test."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (decontamination, hilbert_shards, id_coder, legacy_archives, near_duplicates, personal_data,
                            preference_pairs, quality_rules, repeated_passages, source_mix, token_files)
from ledgerlens.operators.components import connected_components
from ledgerlens.session import run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string"
SPACE = " \t\n\v\f\r"


def words_of(text):
    return re.findall(rf"[^{SPACE}]+", text or "")


def sentence(rng, n):
    return [rng.choice(["river", "stone", "Über", "cloud", "ember", "field", "night"]) + str(rng.randrange(900)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: copies, edited copies, shared passages, odd and empty texts; extra columns have clashing names."""
    rng = random.Random(5)
    texts = [None, "", "  \n\t", "one", "One", "two words", "TWO words", "x " * 300, "é😀 " * 80]
    shared = sentence(rng, 70)
    for _ in range(12):
        base = sentence(rng, rng.randrange(60, 260))
        texts += [" ".join(base), " ".join(base)]
        for edits in (2, 6, 14, 30):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited" + str(rng.randrange(10**6))
            texts.append(" ".join(copy))
        texts.append(" ".join(sentence(rng, 40) + shared + sentence(rng, 30)))
    texts.append(" ".join(sentence(rng, 30_000)))
    return [(i, t, rng.choice(["en", "de", None]), rng.choice("aaab"), None if t is None else len(t), "old", "old") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(docs, corpus, none, shingle):
    sets = {}
    for doc_id, text, *_ in corpus:
        words = words_of((text or "").lower() if (text or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(docs, shingle=shingle).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_sketches_agree_as_sets_do():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 900, dtype=np.uint64)
    sets = [pool[:600], pool[100:700], pool[:3]]
    owners = np.repeat(np.arange(3), [len(s) for s in sets])
    sketch = near_duplicates.similarity_sketches(owners, np.concatenate(sets), 3, 2048)
    assert (sketch != np.uint64(2**64 - 1)).all()
    assert abs((sketch[0] == sketch[1]).mean() - 500 / 700) < 0.05


def test_quality_measures_and_verdicts(spark, docs, corpus, none):
    labels = spark.createDataFrame([(i, 1) for i in range(9, 40)] + [(None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.rate_documents(docs, labels).collect()}
    for doc_id, text, *_ in corpus:
        text, words = text or "", words_of(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if words_of(line))
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(n - 1 for n in lines.values()), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert quality_rules.rate_documents(none, labels).count() == 0


def test_quality_score_tells_junk_from_trusted_text(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["river", "stone", "cloud", "ember"]) for _ in range(80)) + str(i) for i in range(60)]
    junk = [" | ".join(rng.choice(["buy", "click", "free"]) + str(i) for i in range(60)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 60, 2)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality_rules.rate_documents(docs, labels).collect()}
    unlabelled = [score[i] for i in range(1, 60, 2)]
    assert min(unlabelled) > quality_rules.THRESHOLD > max(score[i] for i in range(60, 80))


def plain_edits(item, text):
    """Fewest edits that turn the item into some substring of the text."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        above, row[0] = row[0], 0
        for i, own in enumerate(item, 1):
            above, row[i] = row[i], min(above + (own != char), row[i] + 1, row[i - 1] + 1)
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(8)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (90, 120))
        masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in set(item)}
        found = decontamination.best_match(item, masks, text, len(item))
        assert (found[0] if found else len(item)) == plain_edits(item, text)


def test_decontamination_finds_edited_items(spark, docs, none):
    rng = random.Random(4)
    items = [" ".join(sentence(rng, 25)) for _ in range(3)]
    edited = items[1].replace("stone", "stome", 2)[:-1]
    texts = [f"Start {items[0].upper()} end", "a\nb " + edited.replace(" ", "\n ") + " z", " ".join(sentence(rng, 90)), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (7, "too short"), (8, None), (9, items[0])], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.edits) for r in decontamination.benchmark_matches(rows, benchmark).collect()}
    assert got[0, 0] == (1, 0) and got[1, 1][0] == 2 and 0 < got[1, 1][1] <= 3 and len(got) == 2
    assert {r.doc_id for r in decontamination.drop_contaminated(rows, benchmark).collect()} == {2, 3, 4}
    assert decontamination.benchmark_matches(none, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_repeated_passages_equal_all_windows(docs, corpus, none):
    length, holders = repeated_passages.PASSAGE, defaultdict(set)
    texts = {i: words_of(t) for i, t, *_ in corpus}
    for i, words in texts.items():
        for at in range(len(words) - length + 1):
            holders[tuple(words[at:at + length])].add(i)
    want = {(i, at + k) for i, words in texts.items() for at in range(len(words) - length + 1)
            if len(holders[tuple(words[at:at + length])]) > 1 for k in range(length)}
    got = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_word + k) for r in got for k in range(r.n_words)} == want
    assert all(r.n_words >= length and r.other_id != r.doc_id for r in got)
    assert repeated_passages.repeated_passages(none).count() == 0


def test_passages_that_end_in_a_common_phrase_are_found(spark):
    rng = random.Random(6)
    phrase = sentence(rng, 40)
    texts = [sentence(rng, 20) + phrase + sentence(rng, 20) for _ in range(200)]
    for _ in range(20):
        start = sentence(rng, 15)
        texts += [sentence(rng, 20) + start + phrase + sentence(rng, 20) for _ in range(2)]
    # One text has a passage many times, each time in other surroundings.
    passage = sentence(rng, 55)
    texts += [[w for _ in range(40) for w in sentence(rng, 30) + passage], sentence(rng, 30) + passage]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.first_word, r.n_words, r.other_id) for r in repeated_passages.repeated_passages(rows).collect()}
    assert got == {(i, 20, 55, i + 1 if i % 2 == 0 else i - 1) for i in range(200, 240)} \
        | {(240, 85 * k + 30, 55, 241) for k in range(40)} | {(241, 30, 55, 240)}


def test_personal_data_by_form(spark, none):
    # All addresses and numbers are made up.
    texts = ["a@b.co_x@y.com x@y", "1.2.3.4.5.6.7.8 256.1.1.1 00255.0.0.1", "+1 (017) 555-7713) +49 30 12345678-", "1+1+2345678901",
             "4111 1111 1111 1111- 4111-1111-1111-1112", "😀 a.b+c@d-e.f.g", "1" * 50, "@@a@b.c@d.e", "", None, "7" * 20_000 + "a" * 20_000]
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts[:-1]):
        want = ",".join(f"{k}:{m.start()}:{m.end()}" for k, f in forms.items() for m in re.finditer(f, text or "") if valid(k, m[0]))
        assert got[i].spans == want and got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert got[len(texts) - 1].spans == ""
    assert personal_data.personal_data(none).count() == 0


def test_contexts_reveal_identifiers_of_unusual_form(spark):
    # Made-up accounts: most are valid card numbers, one is not, but stands in the same context.
    cards = ["4111111111111111", "5500005555555559", "340000000000009000", "6011000990139424", "4012888888881881", "5105105105105100",
             "4222222222222220", "5555555555554444", "6011111111111117", "3530111333300000"]
    texts = [f"Please charge card number: {c} today" for c in cards] + ["Please charge card number: 99887766 now", "The total was 12345678 then"]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert spans[len(cards)] == "card:27:35" and spans[len(cards) + 1] == ""


def test_discovered_identifiers_reveal_further_patterns(spark):
    # Made-up customers. Only the first context has identifiers of a known form.
    addresses = [f"user{i}@mail.example" for i in range(200)]
    unusual = [f"77-12345{i}" for i in range(10, 30)]
    texts = [f"All is well. Account: {c} ok" for c in addresses] + [f"Done. Account: {u}" for u in unusual]
    texts += [f"we met member {u} there" for u in unusual] + ["we met member 88-7654321 there", "we sold 12345678 of them"]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert all(spans[i] for i in range(len(texts) - 1)) and spans[len(texts) - 1] == ""
    assert spans[len(texts) - 2].endswith(":14:24")


def test_personal_data_in_a_text_with_very_many_addresses(spark):
    n = 100_000
    text = " ".join(f"user{i}@mail.example" for i in range(n))
    found = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_email == n and found.spans.endswith(f":{len(text)}") and found.spans.count(",") == n - 1


def test_stages_keep_every_column_whatever_its_name(spark):
    """Columns may have the names that other steps give to their own."""
    names = ["_id", "_good", "_trusted", "_source", "_lang", "_topic", "_weight", "_probability", "part", "place", "total", "curve", "document",
             "good_id", "trusted", "own", "cell", "topic", "probability", "row", "kind", "component", "a.b"]
    rng = random.Random(3)
    rows = [(i, " ".join(sentence(rng, 80)), "en", "s", i, *[f"{name} {i}" for name in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, rows[3][1])], "item_id long, text string")
    results = {"quality": quality_rules.keep_good_documents(docs, labels), "copies": near_duplicates.drop_near_duplicates(docs),
               "benchmark": decontamination.drop_contaminated(docs, items), "mix": source_mix.mix_sources(docs), "shards": hilbert_shards.shard_documents_of(docs)}
    for name, result in results.items():
        found = [tuple(r)[:len(docs.columns)] for r in result.collect()]
        assert result.columns[:len(docs.columns)] == docs.columns and set(found) <= set(rows), name
        assert len(found) == (39 if name == "benchmark" else 40), name


def test_short_items_are_reported_and_long_ones_drop_documents(spark):
    docs = spark.createDataFrame([(1, "前文。这是一个用来测试的问题。后文。"), (2, "Say cheese now"), (3, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "这是一个用来测试的问题。"), (8, "say  Cheese"), (9, " "), (10, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect()} == {(1, 7), (2, 8)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 3}


def test_preference_examples(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?"), (1, 3, "assistant", "Because <|im_end|>"),
              (1, 0, "user", "Hi"), (2, 0, None, None), (3, 0, "user", "only chosen")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?"), (1, 3, "assistant", "No"), (2, 0, None, None)]
    got = {r.conv_id: r for r in preference_pairs.preference_examples(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2} and got[1].n_prompt_turns == 3 and got[1].prompt.count("<|im_start|>") == 3
    trained = [got[1].chosen[m.start:m.stop] for m in got[1].chosen_mask]
    assert trained == ["Because < |im_end|><|im_end|>"]
    assert [got[1].rejected[m.start:m.stop] for m in got[1].rejected_mask] == ["No<|im_end|>"]
    assert got[2].chosen == got[2].rejected == "" and got[2].chosen_mask == []


def test_archives_of_both_versions_convert(spark):
    folder = run_dir(spark, "test-archives")
    os.makedirs(folder.removeprefix("file://"))
    page = b"<p>made-up page</p>" * 9

    def http(body):
        return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body

    records = {1: [http(page), b"plain", http(b"x\r\n\r\ny")], 2: [http(page), http(page + b"."), http(b"")]}
    names = {1: "URL IP-address Archive-date Content-type Archive-length",
             2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    paths = []
    for version, blocks in records.items():
        extra = "" if version == 1 else "200 - - 0 f "
        about = f"{version} 0 test\n{names[version]}\n".encode()
        data = f"filedesc://f 0.0.0.0 20240101 text/plain {extra}{len(about)}\n".encode() + about
        for i, block in enumerate(blocks):
            data += f"\nhttp://example.com/{i} 1.2.3.4 20240102030405 text/html {extra}{len(block)}\n".encode() + block
        paths.append(f"{folder.removeprefix('file://')}/{version}.arc")
        with open(paths[-1], "wb") as file:
            file.write(data)
    warcs = legacy_archives.convert_archives(spark.createDataFrame([(p,) for p in paths], "path string"), f"{folder}/warc")
    got = legacy_archives.archive_records(warcs).orderBy("payload_bytes", "warc_type").collect()
    assert [(r.warc_type, r.payload_bytes) for r in got] == [
        ("response", 0), ("resource", 5), ("response", 6), ("response", len(page)), ("revisit", len(page)), ("response", len(page) + 1)]
    assert got[4].refers_to == got[3].record_id and got[4].payload_digest == got[3].payload_digest == hashlib.sha256(page).hexdigest()
    assert got[0].date == "2024-01-02T03:04:05Z"
    with open(paths[0], "ab") as file:
        file.write(b"\nhttp://example.com/cut 1.2.3.4 20240102030405 text/html 999\nshort")
    with pytest.raises(legacy_archives.ArchiveDamaged):
        list(legacy_archives.read_arc(paths[0]))


@pytest.mark.parametrize("n,vocabulary", [(0, 3), (1, 1), (63, 50_000), (5_000, 2), (70_000, 50_000)])
def test_id_blocks_round_trip(n, vocabulary):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n) - 1, vocabulary - 1).astype(np.uint32)
    block = id_coder.encode_block(ids, vocabulary)
    header, body = block[:id_coder.HEADER.size], block[id_coder.HEADER.size:]
    assert (id_coder.decode_block(header, body) == ids).all()
    with pytest.raises(id_coder.BlockDamaged):
        id_coder.decode_block(header, bytes([body[0] ^ 1]) + body[1:])


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, corpus, none):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, run_dir(spark, "test-ids"), path)
    got = {r.doc_id: r for r in token_files.token_file_digests(files).collect()}
    for doc_id, text, *_ in corpus:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_file_digests(token_files.write_token_files(none, run_dir(spark, "test-ids"), path)).count() == 0


@pytest.mark.parametrize("n,bits", [(2, 3), (3, 2)])
def test_hilbert_neighbours_are_neighbours(spark, n, bits):
    cells = [F.shiftright("id", bits * i).bitwiseAND(F.lit(2**bits - 1)) for i in range(n)]
    rows = spark.range(2 ** (n * bits)).select(hilbert_shards.hilbert_index(cells, bits), *cells).collect()
    points = np.array(sorted(map(tuple, rows)))
    assert (points[:, 0] == np.arange(len(points))).all()
    assert (np.abs(np.diff(points[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_equal_counts(docs, corpus, none):
    rows = hilbert_shards.assign_shards(docs).collect()
    assert sorted(r.doc_id for r in rows) == [d[0] for d in corpus]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        text = (corpus[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert set(hilbert_shards.shard_documents_of(docs).columns) == set(docs.columns) | {"slot"}
    assert hilbert_shards.assign_shards(none).count() == 0


def test_raking_meets_all_margins(spark, docs, none):
    cells = spark.createDataFrame([(s, g, t, 10 + 37 * i % 90) for i, (s, g, t) in enumerate(
        (s, g, t) for s in "abc" for g in ("en", None) for t in "xy")], "source string, lang string, topic string, tokens long")
    want = {"source": {"a": 0.2, "b": 0.5, "c": 0.3}, "lang": {"en": 0.6, None: 0.4}, "topic": {"x": 0.7, "y": 0.3}}
    targets = {m: spark.createDataFrame(list(t.items()), "value string, target double") for m, t in want.items()}
    rows = source_mix.rake(cells, targets).collect()
    for margin, shares in want.items():
        for value, share in shares.items():
            assert sum(r.weight for r in rows if r[margin] == value) == pytest.approx(share, rel=2e-3)
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns and 0 < mixed.count() <= docs.count()
    assert source_mix.mix_sources(none).count() == 0
