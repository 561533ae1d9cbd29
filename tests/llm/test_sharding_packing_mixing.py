"""Jobs that place whole documents: shards, packed sequences and source mixes."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus import frame, words
from tokenizers import Tokenizer

from pitchweave.llm.mixing import mix_sources
from pitchweave.llm.packing import WordEncoder, best_configuration, configurations, default_tokenizer, pack
from pitchweave.llm.sharding import balanced_shards, longest_first


def test_longest_job_first_goes_to_the_least_loaded_shard():
    # 7 | 5, then 4 to the second, 3 to the first, 3 to the second: loads 10 and 12.
    assert longest_first([7, 3, 5, 4, 3], 2) == [0, 0, 1, 1, 1]


def test_shards_hold_whole_groups_and_are_balanced(docs, rows, no_docs):
    placed = balanced_shards(docs, 3).collect()
    size = lambda text: len((text or "").encode()) + 8
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == Counter(
        (r[0], size(r[1]), zlib.crc32((r[1] or "").encode())) for r in rows
    )
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in shards.values())
    assert len({(r.shard) for r in placed if r["size"] == size(rows[0][1]) and r.text_crc32 == zlib.crc32(rows[0][1].encode())}) == 1
    loads = [sum(r["size"] for r in held) for held in shards.values()]
    groups = Counter()
    for r in rows:
        groups[r[1]] += size(r[1])
    assert len(loads) == 3 and max(loads) - min(loads) <= max(groups.values())
    assert balanced_shards(no_docs, 3).collect() == []


def test_best_configuration_equals_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(5):
        values = np.append(0, rng.random(12))
        best = np.zeros(13)
        for room in range(1, 13):
            best[room] = max(best[room - k] + values[k] for k in range(1, room + 1))
        shape = best_configuration(values, 12)
        assert (shape * np.arange(13)).sum() <= 12 and (shape * values).sum() == pytest.approx(best[12])


@pytest.mark.parametrize("seed", range(3))
def test_configurations_hold_all_pieces_in_nearly_the_fewest_sequences(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 128, 3000), minlength=129)
    plan = configurations(counts, 128)
    assert (sum(shape * times for shape, times in plan) == counts).all()
    assert all((shape * np.arange(129)).sum() <= 128 for shape, _ in plan)
    # No plan needs fewer than the total length asks for, or than there are pieces of over half a sequence.
    fewest = max((counts * np.arange(129)).sum() / 128, counts[65:].sum())
    assert sum(times for _, times in plan) <= 1.01 * fewest + 1


def test_program_places_most_pieces():
    # Few pieces of each of many lengths, mostly short, as documents have them; made up for the test.
    lengths = np.clip(np.random.default_rng(5).gamma(1.3, 120, 3000).astype(int), 3, 511)
    counts = np.bincount(lengths, minlength=513)
    plan, alone = configurations(counts, 512), configurations(counts, 512, passes=0)
    assert (sum(shape * times for shape, times in plan) == counts).all()
    assert sum(times for _, times in plan) <= sum(times for _, times in alone)
    assert {shape.tobytes() for shape, _ in plan} != {shape.tobytes() for shape, _ in alone}


def test_packed_pieces_give_back_all_tokens(docs, rows, no_docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 256):
            part = ids[k : k + 256]
            expected[doc_id, k // 256, k, len(part), zlib.crc32(part.tobytes())] += 1
    found = pack(docs, capacity=256).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 256 + 1
    assert pack(no_docs, capacity=256).collect() == []


def test_tokenizer_folder_is_set():
    assert os.path.exists(default_tokenizer())


def sources(sizes: dict[str | None, int]) -> list[tuple]:
    rows = [(source, k) for source, n in sizes.items() for k in range(n)]
    return [(i, f"word{k} " * 9, "en", source, 1, None, None) for i, (source, k) in enumerate(rows)]


def test_mix_uses_every_document_and_keeps_to_the_repetition_limit(spark):
    docs = frame(spark, sources({"large": 1600, "small": 100, None: 200}))
    mixed = mix_sources(docs, entropy_share=1.0, max_repetition=4.0).collect()
    uses = Counter(r.doc_id for r in mixed)
    assert len(uses) == 1900 and max(uses.values()) <= 4
    by_source = Counter(r.source for r in mixed)
    assert by_source["large"] == 1600 and by_source["small"] == pytest.approx(400, abs=1)
    for source, n in by_source.items():
        weight = next(r.weight for r in mixed if r.source == source)
        assert n / len(mixed) == pytest.approx(weight, abs=0.005)
        half = sum(r.source == source for r in mixed if r.position < 0.5)
        assert half / n == pytest.approx(0.5, abs=0.12)


def test_mix_reaches_the_wanted_entropy(spark):
    docs = frame(spark, sources({"a": 900, "b": 90, "c": 10}))
    weights = {r.source: r.weight for r in mix_sources(docs, entropy_share=0.7, max_repetition=1000.0).collect()}
    w = np.array(list(weights.values()))
    assert -(w * np.log(w)).sum() == pytest.approx(0.7 * np.log(3), rel=1e-3)


def test_budget_takes_part_of_each_source(spark):
    docs = frame(spark, sources({"a": 500, "b": 300}))
    mixed = mix_sources(docs, budget=2000).collect()
    assert 2000 <= sum(r.n_tokens for r in mixed) <= 2000 + 2 * 10
    assert max(Counter(r.doc_id for r in mixed).values()) == 1


def test_mix_keeps_odd_rows_and_replaces_clashing_columns(docs, rows, no_docs):
    mixed = mix_sources(docs.withColumnRenamed("row", "epoch"))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "n_tokens", "weight", "epoch", "position", "block"]
    found = mixed.collect()
    assert {(r.doc_id, r.text) for r in found} == {(r[0], r[1]) for r in rows}
    assert all(r.n_tokens == len(words(r.text)) + 1 for r in found)
    assert mix_sources(no_docs).collect() == []


def test_an_encoder_forgets_words_before_they_take_much_memory():
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for k in range(6):
        encoder.encode(pa.array([" ".join(map(str, range(k * 60_000, (k + 1) * 60_000)))]))
        assert len(encoder.known) <= 320_000


def test_an_encoder_loads_its_tokenizer_where_it_encodes():
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    assert not any(isinstance(value, Tokenizer) for value in vars(encoder).values())
    ids, _ = encoder.encode(pa.array(["two words"]))
    assert ids.tolist() == [*Tokenizer.from_file(default_tokenizer()).encode("two words", add_special_tokens=False).ids, 0]
