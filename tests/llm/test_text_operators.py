"""The text operators against plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremor.llm import passages
from tremor.llm.byte_repeats import remove_earlier_strings
from tremor.llm.line_dedup import drop_repeated_lines
from tremor.llm.mixing import mix_sources, mixed_documents
from tremor.llm.near_copies import keep_one, near_copies
from tremor.llm.packing import encoder, fill, pack
from tremor.llm.pseudonyms import DAYS, LATE_DAYS, permute, pseudonymise
from tremor.llm.simhash import add_fingerprints, edit_sensitivity, within_radius
from tremor.llm.topk import search_embeddings
from tremor.llm.toxicity import fit_and_score
from tremor.llm.word_repeats import remove_repeated_passages

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, periodic and empty texts."""
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdéñst"), rng.integers(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words, n))
    shared, long = text(60), text(3000)
    near = long.split(" ")
    near[1500] = "changed"
    texts = [text(int(n)) for n in rng.integers(1, 200, 30)]
    texts += [f"{text(20)}\n{shared} {text(9)}" for _ in range(12)] + [long, long, " ".join(near), None, None, "", "\n\n", "one", "ONE", "One two"]
    texts += ["la " * 300, "x" * 500, f"  {shared}  \n\tÉtat  DES choses \n{shared.upper()}", "état  des choses ici\nÉTAT  DES CHOSES ICI\nétat  des choses ici"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 4}" if i % 5 else None, i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long").repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def covered(length: int, starts: list[int], width: int) -> np.ndarray:
    gone = np.zeros(length, bool)
    for at in starts:
        gone[at : at + width] = True
    return gone


def test_lines_stay_in_their_first_document(docs, texts, empty):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("batch_bytes, shared_pieces", [(1 << 12, 1000), (1 << 22, 1000), (1 << 12, 3), (1 << 22, 3)])
def test_bytes_of_earlier_strings_go(docs, texts, empty, monkeypatch, batch_bytes, shared_pieces):
    monkeypatch.setattr(passages, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(passages, "SHARED_PIECES", shared_pieces)
    bodies, first = {i: (t or "").encode() for i, t in texts.items()}, {}
    for i, body in bodies.items():
        for at in range(len(body) - 49):
            first.setdefault(body[at : at + 50], i)
    got = {r.doc_id: r for r in remove_earlier_strings(docs).collect()}
    for i, body in bodies.items():
        gone = covered(len(body), [a for a in range(len(body) - 49) if first[body[a : a + 50]] < i], 50)
        assert bytes(got[i].kept) == np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(body), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
    assert remove_earlier_strings(empty).count() == 0


@pytest.mark.parametrize("batch_bytes, shared_pieces", [(1 << 12, 1000), (1 << 22, 1000), (1 << 12, 3), (1 << 22, 3)])
def test_words_of_repeated_passages_go(docs, texts, monkeypatch, batch_bytes, shared_pieces):
    monkeypatch.setattr(passages, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(passages, "SHARED_PIECES", shared_pieces)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[a : a + 35]) for w in words.values() for a in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, own in words.items():
        gone = covered(len(own), [a for a in range(len(own) - 34) if seen[tuple(own[a : a + 35])] > 1], 35)
        assert (got[i].kept, got[i].n_words, got[i].n_removed) == (" ".join(w for w, g in zip(own, gone) if not g), len(own), gone.sum())


def test_no_shard_takes_all_pieces_of_a_common_passage(spark, monkeypatch):
    """Passages around one that all documents share are dealt one by one, and the right ones go."""
    rng = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 10**6, n))
    common = text(60)
    docs = spark.createDataFrame([(i, f"{text(40)} {common} {text(40)}") for i in range(300)], "doc_id long, text string")
    monkeypatch.setattr(passages, "SHARED_PIECES", 100)
    together = spark.sparkContext.accumulator(0)  # pieces of the most common anchor, summed over shards

    def remove(docs, read, judge, *rest, **options):
        def counted(data, sizes, owners, anchors):
            together.add(int(np.unique(anchors, return_counts=True)[1].max()))
            return judge(data, sizes, owners, anchors)

        return passages.remove_repeats(docs, read, counted, *rest, **options)

    monkeypatch.setattr("tremor.llm.word_repeats.remove_repeats", remove)
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {60}
    assert together.value <= 100


def groups_by_all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """For each document the size of its set of 4-word shingles, and the smallest one that links reach."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[a : a + 4]) for a in range(len(words) - 3)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("rows", [None, 4])
def test_near_copies_match_all_pairs(docs, texts, empty, monkeypatch, rows):
    if rows:
        monkeypatch.setattr("tremor.llm.near_copies.BUCKET_ROWS", rows)
        monkeypatch.setattr("tremor.llm.near_copies.SLICE_ROWS", rows)
    expected = groups_by_all_pairs(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, 4, 85).collect()}
    assert got == expected
    assert keep_one(docs, n=4, percent=85).count() == len({root for _, root in expected.values()})
    assert near_copies(empty).count() == 0


def test_large_groups_of_near_copies_are_whole(spark, monkeypatch):
    """Slices of a few documents find the same groups as all pairs, where hubs do not reach everyone."""
    monkeypatch.setattr("tremor.llm.near_copies.BUCKET_ROWS", 30)
    monkeypatch.setattr("tremor.llm.near_copies.SLICE_ROWS", 7)
    monkeypatch.setattr("tremor.llm.near_copies.HUBS", 2)
    rng, texts = np.random.default_rng(3), []
    base = [f"w{i}" for i in rng.integers(0, 9999, 120)]
    for i in range(90):  # a chain that drifts away from its start, and breaks twice
        for spot in rng.integers(0, 120, 9 if i in (30, 60) else 2):
            base[spot] = f"new{i}"
        texts.append(" ".join(base))
    texts = dict(zip(rng.permutation(len(texts)).tolist(), texts))
    docs = spark.createDataFrame([*texts.items(), (5, texts[5])], "doc_id long, text string")
    got = near_copies(docs, 4, 85).collect()
    assert len(got) == 91 and {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_all_pairs(texts)


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    text = lambda seed: " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 9999, 60))
    rows = [(1, text(1)), (1, text(1)), (2, text(1)), (2, text(2)), (3, text(2)), (4, text(3)), (None, text(1))]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text(1)), (2, text(2)), (4, text(3)), (None, text(1))], key=str)


def test_mix_meets_targets(docs, texts, empty):
    rows = mix_sources(docs, block_words=8, shard_rows=5).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs, block_words=8, shard_rows=5).collect()), key=str)
    taken, targets = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target, r.source_size
    total = sum(size for _, size in targets.values())
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * size + 1e-6 and abs(taken[s] - t) <= 64 for s, (t, size) in targets.items())
    assert mix_sources(empty).count() == 0 and mixed_documents(docs).columns == docs.columns


def test_packing_loses_no_token(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, with_ids=True).collect():
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length].tolist() and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, end in [(pieces[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == end if end else at <= 1024 and at & (at - 1) == 0
    assert pack(empty).count() == 0


def test_added_tokens_in_a_text_are_one_id():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encode, tokenizer = encoder(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made-up texts that spell out the token.
    for text, times in [("one <|endoftext|> two", 1), ("<|endoftext|>", 1), ("one<|endoftext|>\n\ntwo  <|endoftext|>" + " " * 1200, 2), ("one <|endoftext| > two", 0)]:
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids and ids.count(50256) == times


def test_fill_leaves_no_gap():
    lengths = np.random.default_rng(1).integers(1, 64, 500).tolist()
    placed = fill(lengths, 64)
    totals = Counter()
    for _, _, length, at in placed:
        totals[at] += length
    assert sum(totals.values()) == sum(lengths) and all(n & (n - 1) == 0 and n <= 64 for n in totals.values())


def test_fill_cuts_only_what_fits_nowhere():
    lengths = np.random.default_rng(2).integers(1, 700, 3000).tolist()
    placed = fill(lengths, 1024)
    rooms = Counter()
    for _, _, length, at in placed:
        rooms[at] += length
    for piece, start, length, at in placed:
        assert start + length == lengths[piece] or max(rooms.values()) < lengths[piece] - start
        rooms[at] -= length


def test_fingerprints_follow_the_text(docs, texts, empty):
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in edit_sensitivity(docs).collect()}
    for i, after in zip(order, order[1:] + order[:1]):
        text, cut = texts[i] or "", len(texts[i] or "") // 3
        edited = text[: len(text) - cut] + (texts[after] or "")[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert (got[i].fingerprint == got[after].fingerprint) == (got[i].near_next == 1)
    prints = add_fingerprints(docs).cache()
    exact = {r.doc_id: int(r.fingerprint, 16) for r in prints.collect()}
    found = {(r.query_id, int(r.fingerprint, 16)) for r in within_radius(prints, prints, 6).collect()}
    assert found == {(i, b) for i, a in exact.items() for b in exact.values() if (a ^ b).bit_count() <= 6}
    assert edit_sensitivity(empty).count() == 0


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 16).tolist()) for i in range(300)] + [(i, [0.25] * 16) for i in range(300, 340)]
    odd = [(400, None), (450, [0.1, None]), (500, [float("nan")] * 16), (550, [float("inf")] * 16), (None, [0.1] * 16)]
    got = {tuple(r) for r in search_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    whole = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    for q, _ in rows[::50]:
        scores = whole @ whole[q]
        best = sorted((i for i in range(len(rows)) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)} <= got
    assert len(got) == 5 * len(rows[::50])


def test_top_k_takes_each_id_once(spark):
    """A row is left out just for the query that it is itself; rows that repeat its id or all of it are results."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-5, 5, 6).astype(float).tolist()) for i in range(120)]
    others = [(i, [-9.0] * 6) for i in range(0, 120, 7)]
    search = lambda some: sorted(map(tuple, search_embeddings(spark.createDataFrame(some, "vec_id long, embedding array<double>"), factor=1).collect()))

    def expected(some):
        whole, found = np.array([v for _, v in some]).astype(int), []
        for at in (at for at, (i, _) in enumerate(some) if i % 50 == 0):
            scores = whole @ whole[at]
            best = sorted((-int(scores[n]), some[n][0]) for n in range(len(some)) if n != at)[:5]
            found += [(some[at][0], rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
        return sorted(found)

    for some in (rows, rows * 3 + others, rows + rows[:60] + others, rows[:1] * 9):
        assert search(some) == expected(some)
    assert len(search(rows)) == 15
    assert len(search(rows[:3])) == 2 and search(rows[:1]) == [] and search(rows[1:9]) == []


def test_extra_columns_stay_whatever_their_names(spark):
    line = "a line that both documents hold"
    names = "line_text long, line_doc long, line_bits long, row long, copy long, copies long, mix_doc long, doc long, size long, col long"
    made_up = [(i, f"{line}\nline {i} of this document", "s", *range(70 + i, 80 + i)) for i in range(2)]
    docs = spark.createDataFrame(made_up, f"doc_id long, text string, source string, {names}")
    kept = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(*made_up[0], 2, 0), (1, "line 1 of this document", *made_up[1][2:], 2, 1)]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(made_up)


def test_pseudonyms_keep_their_format(spark):
    # All values are made up for this test.
    text = "+1 (389) 555-5010, 10.0.0.1 and a.b@x.com; 4111 1111 1111 1111, 4111111111111112, 2024-02-29, 2023-02-29"
    rows = [(1, text), (2, "again 10.0.0.1."), (3, None), (4, ""), (5, "version 1.2.3 of 12345")]
    got = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    address = re.search(r"\d+\.\d+\.\d+\.\d+", got[1].text)[0]
    assert got[1].n_replaced == 5 and got[2].text == f"again {address}." and address != "10.0.0.1"
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", got[1].text)[0].replace(" ", "")
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1])) % 10 == 0
    assert "4111111111111112" in got[1].text and "2023-02-29" in got[1].text and "2024-02-29" not in got[1].text
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "version 1.2.3 of 12345")
    assert spark.range(DAYS[0] * DAYS[1]).select(permute(F.col("id"), *DAYS, "k", "t").alias("v")).agg(F.countDistinct("v"), F.max("v")).first() == (73050, 73049)


def test_common_forms_of_phone_numbers_and_dates_are_replaced(spark):
    # All values are made up for this test.
    phones = ["+15551234567", "555.123.4567", "555 123 4567", "+49 151 12345678", "+1.555.123.4567", "+33 1 23 45 67 89", "(555) 123 4567", "1-555-123-4567", "555-123-4567", "+1 555 123 4567"]
    dates = ["12/25/2024", "5/3/2024", "2/25/2024", "25/12/2024", "5.3.2024", "2024-12-25"]
    values = phones + dates
    got = [r.text for r in pseudonymise(spark.createDataFrame([(i, f"on {v}, ok") for i, v in enumerate(values)], "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    new = [re.fullmatch(r"on (.+), ok", text)[1] for text in got]
    assert all(a != b for a, b in zip(values, new))
    assert [re.sub(r"\d", "0", v) for v in phones] == [re.sub(r"\d", "0", v) for v in new[: len(phones)]]
    assert new[0].startswith("+1") and new[3].startswith("+49 ") and len({re.sub(r"\D", "", v)[-10:] for v in (new[0], new[1], new[2], *new[7:10])}) == 1
    assert all(re.fullmatch(r"\d+([/.-])\d+\1\d+", v) for v in new[len(phones) :])


def test_month_first_dates_stay_different(spark):
    days = spark.range(DAYS[0] * DAYS[1]).selectExpr("id doc_id", "date_add(date'1900-01-01', cast(id as int)) day").where("day(day) > 12")
    got = pseudonymise(days.selectExpr("doc_id", "date_format(day, 'MM/dd/yyyy') text"), "key")
    right = F.col("text").rlike(r"^\d\d/(1[3-9]|[23]\d)/(19\d\d|20\d\d|2100)$") & F.try_to_timestamp("text", F.lit("MM/dd/yyyy")).isNotNull()
    assert got.agg(F.countDistinct("text"), F.count_if(right)).first() == (days.count(),) * 2 == (LATE_DAYS[0] * LATE_DAYS[1] - 1,) * 2


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    rated = fit_and_score(docs, labels).join(labels, "doc_id").where("held_out").select("toxicity", "toxic", "offending").collect()
    bad, good = ([r.toxicity for r in rated if r.toxic == v] for v in (1, 0))
    assert np.mean([[b > g for g in good] for b in bad]) > 0.8
    assert fit_and_score(docs.limit(0), labels.limit(0)).count() == 0


def test_toxicity_names_the_offending_sentences(spark):
    # All texts are made up for this test; "vile" and "grub" stand for insults.
    rng = np.random.default_rng(8)
    calm = lambda: " ".join(rng.choice(["we", "met", "near", "old", "trees", "today", "and", "sang", "for", "rain"], 7)).capitalize() + "."
    rows = [(i, " ".join([calm(), "You vile grub!" if i % 3 == 0 else calm(), calm()]), i % 3 == 0) for i in range(300)]
    odd = [(900, None), (901, ""), (902, calm() * 5000 + " you VILE grub."), (0, rows[0][1]), (0, rows[0][1]), (None, "Vile grub.")]
    docs = spark.createDataFrame([(i, t, "mine", 7) for i, t in [r[:2] for r in rows] + odd], "doc_id long, text string, toxicity string, toxic long")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows] + [(901, None), (0, 1)], "doc_id long, toxic int")
    rated = fit_and_score(docs, labels).collect()
    assert len(rated) == len(rows) + len(odd) and all(r.toxic == 7 and 0 <= r.toxicity <= 1 for r in rated)
    for r in rated:
        said = [r.text.lower()[s.start : s.start + s.length].strip() for s in r.offending]
        bad = "vile" in (r.text or "").lower()
        assert (r.toxicity >= 0.5) == bad and said == (["vile grub" if r.doc_id is None else "you vile grub"] if bad else [])
