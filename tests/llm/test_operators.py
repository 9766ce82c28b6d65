"""Small cases with known answers, odd rows and brute-force comparisons. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from murmur.llm import (exact_dedup, fingerprints, jaccard_join, language, licences, mixing,
                        perfect_hash, pieces, repeats, token_files, warc)
from murmur.llm.huffman import Codebook, code_lengths
from murmur.llm.storage import new_folder

DOCS = "doc_id long, text string, lang string, source string, size long"
WORDS = [a + b for a in ("ka", "lo", "mi", "re", "tu", "vo") for b in ("den", "fir", "gal", "hop", "n", "ss")]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, nulls in every column, repeated rows and a clashing column name."""
    base = prose(1, 200)
    rows = [(1, base, "en", "a", 5), (2, base.upper(), "en", "a", None), (3, base + " tail", None, "b", 1),
            (4, None, "de", None, 1), (5, "", "de", "b", 1), (6, " \n\t", "de", "b", 1), (7, "one two", "en", "c", 1),
            (7, "one two", "en", "c", 1), (None, base, "en", "a", 1), (9, prose(2, 5000), "en", "c", 1),
            (10, "12 34 !!", "en", "c", 1), (11, "ÉTÉ", "fr", "c", 1), (12, "été", "fr", "c", 1)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_perfect_hash_fills_slots_and_finds_members():
    digests = np.random.default_rng(0).integers(0, 256, (5000, 32), dtype=np.uint8)
    sizes, bits, slots = perfect_hash.assign_slots(digests[:4000])
    assert sorted(slots) == list(range(4000))
    found = perfect_hash.find_slots(sizes, bits, digests)
    assert (found[:4000] == slots).all() and found.max() < 4000


def test_exact_dedup_keeps_largest_id(odd_docs, no_docs):
    rows = exact_dedup.label_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.doc_id].append(r)
    assert by_id[1][0].keep_id == 2 and by_id[1][0].group_size == 3 and not by_id[1][0].kept
    assert by_id[None][0].keep_id == 2 and not by_id[None][0].kept
    assert by_id[4][0].keep_id == 5 and by_id[11][0].keep_id == 11
    assert sorted(r.kept for r in by_id[7]) == [False, True]
    kept = exact_dedup.drop_repeats(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 7, 9, 10, 11, 12]
    assert exact_dedup.label_repeats(no_docs).count() == exact_dedup.drop_repeats(no_docs).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), "en", f"s{i % 7}" if i % 9 else None, 0)
                                  for i in range(1500)], DOCS)
    rows = mixing.mix(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    total = rows.groupby("source", dropna=False).agg(size=("size", "sum"), known=("source_size", "first"),
                                                     target=("target", "first"), taken=("taken", "sum"))
    assert (total["size"] == total["known"]).all() and (rows["taken"] <= 2 * rows["size"]).all()
    assert abs(total["target"].sum() - 1.5 * total["size"].sum()) < 1e-6 * total["size"].sum()
    assert (total["target"] <= 2 * total["size"] + 1e-6).all() and (abs(total["taken"] - total["target"]) < 20).all()
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert dict(zip(rows.doc_id, rows.taken)) == dict(zip(again.doc_id, again.taken))
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert {i: n for i, n in zip(rows.doc_id, rows.taken // rows["size"]) if n} == copies
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.mix(no_docs).count() == mixing.mixed_documents(no_docs).count() == 0


def test_mix_of_small_sources_comes_near_its_targets(spark):
    """Ten documents of very different length per source: no other choice of one document would be nearer."""
    docs = spark.createDataFrame([(100 * s + i, prose(i + 10 * s, 5 * 2 ** (i % 7) + s), "en", f"s{s:02}", 0)
                                  for s in range(12) for i in range(10)], DOCS)
    rows = mixing.mix(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    assert (rows.taken <= 2 * rows["size"]).all()
    for _, of in rows.groupby("source"):
        gap = of.target.iloc[0] - of.taken.sum()
        left = of[of.taken // of["size"] == min(of.taken // of["size"])]
        assert gap <= 0 or (abs(left["size"] - gap) >= gap - 1e-9).all()


def test_huffman_round_trip_with_short_codes():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.02, 5000), 900).astype(np.uint32)
    symbols, counts = np.unique(ids, return_counts=True)
    lengths = code_lengths(counts, 10)
    assert lengths.max() <= 10 and (2.0 ** -lengths).sum() == 1
    book = Codebook(symbols, lengths)
    data, edges, at = book.encode(ids, np.array([5000]))
    starts = at[::512]
    assert (book.decode(data.tobytes(), starts, np.minimum(512, 5000 - 512 * np.arange(len(starts)))) == ids).all()


def test_token_files_match_tokenizer(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path, file = new_folder(spark, "tokens"), tokenizer("word_bpe_49k.json")
    token_files.write_token_files(odd_docs, path, file)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 9, 10, 11, 12]
    texts, place = {r.doc_id: r.text or "" for r in odd_docs.collect()}, 0
    for r in rows:
        ids = [*Tokenizer.from_file(file).encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and (r.start, r.n_tokens) == (place, len(ids))
        place += len(ids)
    empty = new_folder(spark, "tokens")
    token_files.write_token_files(no_docs, empty, file)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_ids_of_special_strings_and_accents(spark):
    from tokenizers import Tokenizer

    texts = ["a <|ENDOFTEXT|> b", "<|endoftext|>", "x<|endoftext|>. <|EndOfText|>", "Élan, ÀÉ; straße! ÿ×÷ don't O'Ré's",
             "I\u0307 İstanbul ΟΔΟΣ e\u0301té", "A1b2, c#d&e$ f|g 7 77", "a\u00a0b\u2003c\td"]
    rows = token_ids_of(spark, texts)
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    assert rows == [[*library.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def token_ids_of(spark, texts: list[str]) -> list[list[int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_files.token_ids(docs, tokenizer("word_bpe_49k.json"), 1).orderBy("doc_id").collect()
    return [np.frombuffer(r.ids, "<u4").tolist() for r in rows]


def test_archives_are_read_by_ranges(spark):
    rows = [(i, f"http://x/{i}" if i % 3 else None, ["same page", None, "", f"<p>{prose(i, 300)}</p>"][i % 4]) for i in range(60)]
    pages = spark.createDataFrame([*rows, (100, "http://long", "é" * 9_000_000)], "page_id long, url string, html string")
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path)
    for size in (700, 1 << 25):
        found = {r.page_id: r for r in warc.read_archives(spark, path, size).collect()}
        assert len(found) == 61 and found[100].payload_bytes == 18_000_000
        assert found[4].refers_to == 0 and found[5].refers_to == 1 and found[2].refers_to == 1
        assert found[3].payload.decode() == rows[3][2] and found[1].record_type == "response"


def test_language_model_on_held_out_windows(spark, odd_docs, no_docs):
    sounds = {"aa": ["kra", "vok", "zin"], "bb": ["lei", "oua", "mée"]}
    docs = [(i, " ".join(random.Random(i).choices(sounds[k], k=60)), k, "s", 0) for i in range(400) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(docs, DOCS)
    model = language.fit(docs.where("doc_id < 300"))
    rows = language.identify(docs.where("doc_id >= 300"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 98 and all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r.lang_pred for r in language.identify(odd_docs, model).collect()}
    assert odd[4] == odd[5] == odd[10] == "und" != odd[1]
    assert language.fit(no_docs) is None and language.identify(odd_docs, None).count() == odd_docs.count()


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_jaccard_join_matches_all_pairs(spark, odd_docs, no_docs):
    rnd, rows = random.Random(4), []
    for group in range(12):
        words = prose(group, 60 + 10 * group).split()
        for _ in range(12):
            copy = [w if rnd.random() > group / 400 else "changed" for w in words]
            rows.append((len(rows), " ".join(copy), "en", "s", 0))
    rows += [(len(rows) + i, t, "en", "s", 0) for i, t in enumerate([None, "", "a b", "A  b", "a b c"])]
    sets, parent = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    links = [(a, b) for a in sets for b in sets
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while before != parent:
        before = dict(parent)
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    found = jaccard_join.link_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {a: (len(sets[a]), parent[a]) for a in sets}
    assert jaccard_join.link_documents(odd_docs).count() == odd_docs.count()
    assert jaccard_join.drop_near_repeats(odd_docs).columns == odd_docs.columns
    assert jaccard_join.link_documents(no_docs).count() == 0


def test_fingerprints_survive_edits():
    text = prose(8, 900)
    of = fingerprints.text_fingerprint
    assert fingerprints.fingerprint_likeness(of(text), of(text[:3000] + prose(9, 30) + text[3000:])) > 0.8
    assert fingerprints.fingerprint_likeness(of(text), of(prose(10, 900))) < 0.2
    assert of(None) == of("") and fingerprints.fingerprint_likeness(of("x"), None) == 0
    assert len(of("ab" * 100_000)) < 400


def test_pieces_match_library_in_any_chunks(spark, odd_docs, no_docs):
    import sentencepiece
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    file = tokenizer("piece_bpe_32k.model")
    with open(file, "rb") as f:
        proto = ModelProto.FromString(f.read())
    for piece, score in zip(proto.pieces, pieces.scores_of(proto)):
        piece.score = score
    proto.trainer_spec.model_type = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    score = lambda ids: sum(proto.pieces[i].score for i in ids)
    for chunk, run in ((64, 3), (64, 500), (pieces.CHUNK, 1)):
        for r in pieces.encode(odd_docs, file, chunk, run).select("doc_id", "ids", pieces.decode("ids", file).alias("back")).collect():
            text = next(d.text or "" for d in odd_docs.collect() if d.doc_id == r.doc_id)
            assert r.back == text and score(r.ids) == score(library.encode(text))
    assert pieces.encode(no_docs, file).count() == 0


def test_licence_rules_use_sentence_order(spark, odd_docs):
    said = dict(licences.SENTENCES)
    rows = [(1, f"x. {said['mit-grant']}\n{said['mit-notice']} y"), (2, f"{said['mit-notice']}\n{said['mit-grant']}"),
            (3, "Text. released under the MIT license!\nThe end. Licensed under CC BY-NC 4.0. More"), (4, None)]
    found = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["MIT", "CC-BY-NC-4.0"]}
    assert licences.find_licences(odd_docs).count() == 0


def test_licences_wrapped_over_lines(spark):
    """Licence texts as they stand in files: wrapped, in comments, below a title without a stop."""
    said = dict(licences.SENTENCES)
    wrapped = lambda mark, *ids: "\n".join(mark + line for i in ids for line in [*textwrap.wrap(said[i], 70), ""])
    rows = [(1, "MIT License\n\nCopyright (c) 2020 A. Name\n" + wrapped("", "mit-grant", "mit-notice", "as-is-software")),
            (2, "/*\n" + wrapped(" * ", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse") + " */\nint x;"),
            (3, wrapped("# ", "isc-grant")), (4, "code();\r\n" + wrapped("// ", "gpl-redistribute").replace("\n", "\r\n")),
            (5, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in '
                "compliance with the License.\n# You may obtain a copy of the License at\n#\n#     http://x.org/"),
            (6, "Title\nReleased under the MIT License\nMore text"), (7, "It is not released under the MIT License."),
            (8, "Released under the MIT License" + " \n" * 100_000 + "agreement."), (9, "Released under the MIT Licenses.")]
    found = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["ISC"], 4: ["GPL-3.0-or-later"], 5: ["Apache-2.0"], 6: ["MIT"], 8: ["MIT"]}


def test_repeated_passages_are_found_in_place(spark, odd_docs, no_docs):
    shared, short = prose(50, 70), prose(51, 40)
    rows = [(1, f"{prose(52, 100)} {shared} {prose(53, 30)}"), (2, f"{shared} {prose(54, 90)}"),
            (3, f"{short} {prose(55, 90)}"), (4, f"{prose(56, 90)} {short}"), (5, None)]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 100, 170), (2, 0, 70)]
    assert {r.doc_id for r in repeats.repeated_passages(odd_docs).collect()} == {1, 2, 3}
    assert repeats.repeated_passages(no_docs).count() == 0


def test_repeated_passages_of_a_very_long_text(spark):
    """One text repeats a short line 45,000 times, and each other text has it a few times."""
    line = prose(62, 17)
    for other in (2, 3, 4):
        rows = spark.createDataFrame([(1, " ".join([line] * 45_000)), (other, f"{prose(63, 10)} {' '.join([line] * 4)}")],
                                     "doc_id long, text string")
        found = sorted(tuple(r) for r in repeats.repeated_passages(rows).collect())
        assert found == [(1, 0, 17 * 45_000), (other, 10, 78)]


def repeated_by_definition(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    """Joined 50-word windows that several texts have, by a table of all windows."""
    words, owners = {i: t.lower().split() for i, t in texts.items()}, defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - 49):
            owners[tuple(w[k:k + 50])].add(i)
    spans = []
    for i, w in words.items():
        for k in range(len(w) - 49):
            if len(owners[tuple(w[k:k + 50])]) > 1:
                if spans and spans[-1][0] == i and k <= spans[-1][2]:
                    spans[-1] = (i, spans[-1][1], k + 50)
                else:
                    spans.append((i, k, k + 50))
    return sorted(spans)


@pytest.mark.parametrize("sorted_suffixes", [repeats.SORTED, 50])
def test_repeated_passages_beside_a_frequent_line(spark, monkeypatch, sorted_suffixes):
    """Pairs of texts share 20 words and then a 40-word line that all texts have.

    The line's suffixes are sorted in one task or, beyond the limit, compared by window.
    """
    monkeypatch.setattr(repeats, "SORTED", sorted_suffixes)
    line, texts = prose(60, 40), {}
    for i in range(600):
        own = prose(1000 + i // 2 if i < 60 else 5000 + i, 20)
        texts[i] = f"{prose(7000 + i, 30)} {own} {line} {prose(9000 + i, 30)}"
    expected = repeated_by_definition(texts)
    assert {d for d, _, _ in expected} == set(range(60))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert sorted(tuple(r) for r in repeats.repeated_passages(rows).collect()) == expected


def test_repeated_passages_of_two_texts_that_repeat_a_line(spark):
    """Both texts are the same line over and over, at more places than fit an Arrow batch."""
    text = " ".join([prose(61, 60)] * 6000)
    rows = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    found = sorted(tuple(r) for r in repeats.repeated_passages(rows).collect())
    assert found == [(1, 0, 360_000), (2, 0, 360_000)]


def test_damaged_archive_records_are_errors():
    """Bytes are overwritten or cut off on purpose."""
    noise = random.Random(5).randbytes(5000)
    first, second = (warc._member(b"WARC/1.1\r\n" + part) + b"\0" for part in (noise, noise[::-1]))
    archive = first + second
    read = lambda data: list(warc._records(warc._Window(pa.BufferReader(data), len(data)), 0, len(data)))
    assert read(archive) == [b"WARC/1.1\r\n" + noise, b"WARC/1.1\r\n" + noise[::-1]]
    for damaged in (archive[:3000] + b"\0" * 50 + archive[3050:], archive[:-100]):
        with pytest.raises(ValueError, match="damaged record"):
            read(damaged)
