"""A language model of hierarchical Pitman-Yor restaurants.

Each context (the word before) is a restaurant; the words that follow it are
its customers, and customers at one table eat the same dish, the word. Each
table is a customer of the parent restaurant, which all contexts share and
where customers sit at tables likewise, so words seen after one context become
likelier after all. Every word has a restaurant of its own.

The seating is sampled by Gibbs sweeps: the customers of a dish leave their
restaurant and are seated anew, each at an old table or a new one, given
everybody else. Pairs of context and dish only meet in the totals of their
context and of their dish, so Spark samples them in parallel. After each round
it brings the totals up to date and seats the parent's customers. The seating
after each round but the first is a sample, and a word's probability is the
average of its probabilities in the samples. A single customer always has one
table, so only pairs that occur more than once are sampled.

Texts are held in blocks, whose tokens are numbers of the block's own list of
words. A block never sends its tokens: it says what it knows of each distinct
word or pair, sorted into parts by a hash, and is told the sums over all blocks
in the same order. So a shuffle names a pair once a block and no document.
Blocks are stored in buckets, to which what they are told is brought.

Words outside the training vocabulary are one event, so that the probabilities
of the known words and of this event sum to one in every context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tributary.llm.common import ASCII_UPPER, Scratch

#: Tokens from which on a block is full, and those for which there is a part.
_BLOCK, _PART = 1 << 20, 1 << 19
#: Texts whose words are looked up together.
_TEXTS = 256
_LOWER = bytes.maketrans(ASCII_UPPER.encode(), ASCII_UPPER.lower().encode())
#: What the parent's new tables serve: mostly words never seen before.
_NEW_WORD = 0.9


@dataclass(frozen=True)
class Restaurants:
    """The parent's customers, tables and dishes, and the numbers that rule the seating."""

    customers: float
    tables: float
    words: int
    discount: float
    shared_discount: float
    strength: float = 1.0

    def new_dish(self) -> float:
        """The weight of a new table in the parent for one known word."""
        return (self.strength + self.shared_discount * self.tables) * (1 - _NEW_WORD) / max(1, self.words)

    def shared(self, seated: np.ndarray | Column) -> np.ndarray | Column:
        """The parent's probability of words; ``seated`` is their customers there
        less the discount for each of their tables."""
        return (seated + self.new_dish()) / (self.strength + self.customers)

    def unknown(self) -> float:
        return (self.strength + self.shared_discount * self.tables) * _NEW_WORD / (self.strength + self.customers)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng) -> tuple[np.ndarray, np.ndarray]:
    """Seat the customers of many dishes one after another; ``new`` is the
    weight of a new table. Returns the tables and the log weight that corrects
    for seating them in turn. Once 32 are seated, a sixteenth of their number
    comes in together, which changes the mean number of tables by less than 3%."""
    tables, seated, weight = np.ones(len(customers)), np.ones(len(customers)), np.zeros(len(customers))
    at = np.flatnonzero(customers > 1)
    while len(at):
        group = np.minimum(np.maximum(1, seated[at] // 16), customers[at] - seated[at])
        total = seated[at] - discount * tables[at] + new[at]
        alone, chance = group.max() == 1, np.minimum(1, new[at] / total)
        tables[at] += rng.random(len(at)) < chance if alone else rng.binomial(group.astype(int), chance)
        weight[at] += group * np.log(total)
        seated[at] += group
        at = at[seated[at] < customers[at]]
    return tables, weight


def _sweep(customers: np.ndarray, new: np.ndarray, discount: float, rng, sweeps: int) -> np.ndarray:
    """The tables of each dish after so many sweeps."""
    tables, old = seat(customers, new, discount, rng)
    for _ in range(sweeps - 1):
        made, weight = seat(customers, new, discount, rng)
        taken = np.log(rng.random(len(customers))) < weight - old
        tables, old = np.where(taken, made, tables), np.where(taken, weight, old)
    return tables


#: Numbers are kept as bytes, which Spark passes on whole; those not named here are doubles.
_KINDS = {"names": np.int64, "sizes": np.int64, "taught": np.bool_, "tokens": np.int32, "before": np.int32, "word": np.int32}


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``values`` cut into lists of these sizes, each as bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _flat(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The values of a column of lists, one list after the other."""
    column = rows.column(name)
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.frombuffer(b"".join(value for part in parts for value in part.drop_null().to_pylist()), _KINDS.get(name, np.float64))


def _one(values: np.ndarray) -> pa.Array:
    return _lists(values, [len(values)])


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the texts' tokens, and each text's number of them. The
    end of a text is the empty word."""
    tokens, sizes = [], []
    for text in texts:
        found = text.translate(_LOWER).split()  # at ASCII white space
        tokens += found
        tokens.append(b"")
        sizes.append(len(found) + 1)
    coded = pa.array(tokens, pa.large_binary()).dictionary_encode()
    names = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
    return names[coded.indices.to_numpy()], np.array(sizes)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their keys, sizes and whether they are learned from, the
    words' hashes and the tokens as places among these."""
    held, number = [], TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        keys = pa.concat_arrays([h[0] for h in held])
        taught = np.concatenate([h[1].to_numpy(zero_copy_only=False) for h in held]).astype(bool)
        tokens, names = pd.factorize(np.concatenate([h[2] for h in held]))
        sizes = np.concatenate([h[3] for h in held])
        columns = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), *map(_one, (taught, sizes, names, tokens.astype(np.int32)))]
        return pa.RecordBatch.from_arrays([pa.array([number]), *columns], ["block", "keys", "taught", "sizes", "names", "tokens"])

    for batch in batches:
        for some in (batch.slice(i, _TEXTS) for i in range(0, batch.num_rows, _TEXTS)):
            held.append((some.column(0), some.column(1), *_hash_words(some.column(2).to_pylist())))
        if sum(len(h[2]) for h in held) >= _BLOCK:
            yield block()
            held, number = [], number + 1
    if held:
        yield block()


class _Pairs:
    """A block's distinct pairs of a word and the one before it, as places among its words."""

    def __init__(self, block: pa.Table | pa.RecordBatch):
        self.names, self.tokens = _flat(block, "names"), _flat(block, "tokens")
        # A text's end also stands before the next text's first word.
        self.contexts = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        self.at, codes = pd.factorize(self.contexts.astype(np.int64) * len(self.names) + self.tokens)
        self.before, self.word = np.divmod(codes, len(self.names))
        self.taught = np.repeat(_flat(block, "taught"), _flat(block, "sizes")).astype(float)


def _name_pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of hashes."""
    mixed = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) + word.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _order(names: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which names are said, part after part, and the size of each part."""
    # numpy sorts 16-bit numbers several times faster than longer ones.
    part = ((names.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int32)
    return np.argsort(part, kind="stable"), np.bincount(part, minlength=parts)


def _say(block: int, names: np.ndarray, parts: int, **values: np.ndarray) -> pa.RecordBatch:
    """What a block knows of ``names``: a row for each part that has any."""
    order, sizes = _order(names, parts)
    filled = np.flatnonzero(sizes)
    columns = {"block": pa.array(np.full(len(filled), block)), "part": pa.array(filled.astype(np.int32))}
    columns |= {c: _lists(v[order], sizes[filled]) for c, v in {"names": names, **values}.items()}
    return pa.RecordBatch.from_pydict(columns)


def _told(rows: pa.Table, names: np.ndarray, parts: int, *columns: str) -> list[np.ndarray]:
    """The sums that a block is told, in the order of its ``names``."""
    order, rows = _order(names, parts)[0], rows.sort_by("part")
    out = [np.zeros(len(names)) for _ in columns]
    for values, column in zip(out, columns):
        values[order] = _flat(rows, column)
    return out


def _schema(*columns: str) -> str:
    return ", ".join(["block long", "part int", "names binary", *(f"{c} binary" for c in columns)])


def _add_up(said: DataFrame, columns: list[str], listed: bool = False, once: bool = False, seat_shared=None) -> DataFrame:
    """Adds up what blocks say of each name and tells every block the sums of
    its names. A column that is null adds nothing; rows without a block get no
    answer. With ``listed`` each part also has a row without a block, with all
    its names. With ``once`` only the first block that has a name is told its
    sum, and the others minus the sum. ``seat_shared`` gives one more column."""
    made = [*columns, *(["shared"] if seat_shared else [])]

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        part, sizes = rows.column("part")[0].as_py(), pc.binary_length(rows.column("names")).to_numpy() // 8
        at, names = pd.factorize(_flat(rows, "names"))
        sums = {}
        for c in columns:
            given = np.repeat(rows.column(c).is_valid().to_numpy(), sizes)
            sums[c] = np.bincount(at[given], _flat(rows, c), len(names))
        if seat_shared:
            sums["shared"] = seat_shared(part, sums["served"])
        asked = rows.column("block").is_valid().to_numpy()
        kept, sizes = at[np.repeat(asked, sizes)], sizes[asked]
        sign = np.where(pd.Series(kept).duplicated(), -1.0, 1.0) if once else 1.0
        told = {"block": rows.column("block").drop_null(), "part": pa.array(np.full(len(sizes), part, np.int32))}
        told |= {"names": pa.nulls(len(sizes), pa.binary())} | {c: _lists(sums[c][kept] * sign, sizes) for c in made}
        every = {"block": pa.nulls(1, pa.int64()), "part": pa.array([part], pa.int32()), "names": _one(names)}
        every |= {c: _one(sums[c]) for c in made}
        return pa.concat_tables([pa.table(told), *([pa.table(every)] if listed else [])])

    return said.groupBy("part").applyInArrow(run, _schema(*made))


def _each(blocks: DataFrame, do, schema: str) -> DataFrame:
    """``do`` for one block after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield do(batch.slice(i, 1))

    return blocks.mapInArrow(run, schema)


def _number(block: pa.Table | pa.RecordBatch) -> int:
    return block.column("block")[0].as_py()


def _answered(blocks: DataFrame, told: DataFrame, do, schema: str) -> DataFrame:
    """``do`` for each block and what it is told."""
    return blocks.groupBy("block").cogroup(told.where("block is not null").groupBy("block")).applyInArrow(do, schema)


def _say_pairs(parts: int):
    def do(block: pa.RecordBatch) -> pa.RecordBatch:
        pairs = _Pairs(block)
        names = _name_pairs(pairs.names[pairs.before], pairs.names[pairs.word])
        return _say(_number(block), names, parts, n=np.bincount(pairs.at, pairs.taught, len(names)))

    return do


def _ask_for_tables(parts: int):
    """Asks for the tables of the pairs that have several customers."""

    def do(block: pa.RecordBatch) -> pa.RecordBatch:
        pairs, several = _Pairs(block), np.abs(_flat(block, "counts")) > 1
        names = _name_pairs(pairs.names[pairs.before[several]], pairs.names[pairs.word[several]])
        return _say(_number(block), names, parts, tables=np.zeros(len(names)))

    return do


def _count_pairs(parts: int):
    """Adds to a block its pairs' customers in all texts (``counts``), each word's
    own in this block (``n``), and the tables of single customers by context
    (``opened``) and by word (``served``). Pairs with several customers are
    sampled in the first block that has them."""

    def do(block: pa.Table, told: pa.Table) -> pa.Table:
        pairs = _Pairs(block)
        counts = _told(told, _name_pairs(pairs.names[pairs.before], pairs.names[pairs.word]), parts, "n")[0]
        single, several = counts == 1, counts > 1
        by = lambda places: np.bincount(places[single], minlength=len(pairs.names)).astype(float)
        lists = {
            "counts": counts, "n": np.bincount(pairs.tokens, pairs.taught, len(pairs.names)),
            "opened": by(pairs.before), "served": by(pairs.word), "customers": counts[several],
            "before": pairs.before[several].astype(np.int32), "word": pairs.word[several].astype(np.int32),
        }
        for name, values in lists.items():
            block = block.append_column(name, _one(values))
        return block.append_column("one", pa.array([int(single.sum())])).append_column("two", pa.array([int((counts == 2).sum())]))

    return do


_SEATED = "block long, names binary, before binary, word binary, customers binary, tables binary, total binary"


def _say_tables(parts: int):
    """The tables of sampled pairs, by context and by word."""

    def do(block: pa.RecordBatch) -> pa.RecordBatch:
        names, before, word, tables = (_flat(block, c) for c in ("names", "before", "word", "tables"))
        by = lambda places: np.bincount(places, tables, len(names))
        return _say(_number(block), names, parts, opened=by(before), served=by(word))

    return do


def _first_tables(block: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs to sample, with the words that occur in them, each at one table."""
    before, word, customers = (_flat(block, c) for c in ("before", "word", "customers"))
    places, used = pd.factorize(np.concatenate([before, word]))
    before, word = np.split(places.astype(np.int32), 2)
    columns = [_flat(block, "names")[used], before, word, customers, np.ones(len(word)), np.zeros(len(word))]
    names = ["block", "names", "before", "word", "customers", "tables", "total"]
    return pa.RecordBatch.from_arrays([pa.array([_number(block)]), *map(_one, columns)], names)


def _sample(model: Restaurants, sweeps: int, parts: int, turn: int):
    """Seats the customers of pairs of context and word. ``total`` adds up their
    tables in the samples, which are all turns but the first."""

    def do(block: pa.Table, told: pa.Table) -> pa.Table:
        names, before, word, customers, tables, total = (_flat(block, c) for c in ("names", "before", "word", "customers", "tables", "total"))
        opened, served, shared = _told(told, names, parts, "opened", "served", "shared")
        others = served[word] - tables  # the parent's customers from elsewhere
        apart = others - model.shared_discount * np.minimum(shared[word], others)
        new = (model.strength + model.discount * opened[before]) * model.shared(apart)
        tables = _sweep(customers, new, model.discount, np.random.default_rng([turn, _number(block)]), sweeps)
        block = block.drop_columns(["tables", "total"]).append_column("tables", _one(tables))
        return block.append_column("total", _one(total + (turn > 0) * tables))

    return do


def _seat_shared(model: Restaurants, sweeps: int, turn: int):
    """Seats the parent's customers: the tables of each word in all contexts."""

    def do(part: int, served: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([turn, part])
        return np.minimum(_sweep(served, np.full(len(served), model.new_dish()), model.shared_discount, rng, sweeps), served)

    return do


def _score(models: list[Restaurants], n_train: int, n_words: int, key: str, parts: int):
    """The scores of a block's texts from what it is told of its words and pairs."""

    def do(block: pa.Table, told: pa.Table) -> pa.Table:
        pairs, n_pair = _Pairs(block), np.abs(_flat(block, "counts"))
        of_words = told.filter(told.column("n").is_valid())
        of_pairs = told.filter(told.column("tables").is_valid())
        sampled = [f"{what}_{i}" for i in range(len(models)) for what in ("opened", "seated")]
        n, *sampled = _told(of_words, pairs.names, parts, "n", *sampled)
        several, tables = n_pair > 1, np.minimum(n_pair, 1)
        names = _name_pairs(pairs.names[pairs.before[several]], pairs.names[pairs.word[several]])
        tables[several] = _told(of_pairs, names, parts, "tables")[0]
        likely = np.maximum(n_pair - models[0].discount * tables, 0)
        for model, opened, seated in zip(models, sampled[::2], sampled[1::2]):
            known = np.where(n > 0, model.shared(seated), model.unknown())
            likely += (model.strength + model.discount * opened[pairs.before]) * known[pairs.word] / len(models)
        score = np.log10(likely / (models[0].strength + n[pairs.before]))[pairs.at]
        sizes = _flat(block, "sizes")
        by_text = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes)
        score = by_text(score)
        return pa.table({
            key: block.column("keys").combine_chunks().flatten(), "n_tokens": sizes,
            "n_known": by_text((n > 0).astype(np.int64)[pairs.tokens]), "train_tokens": np.full(len(sizes), n_train),
            "add_one": by_text(np.log10((n + 1) / (n_train + n_words + 1))[pairs.tokens]),
            "score": score, "perplexity": 10 ** (-score / sizes),
        })

    return do


def _say_sample(discount: float):
    def do(words: pa.RecordBatch) -> pa.RecordBatch:
        seated = _flat(words, "served") - discount * _flat(words, "shared")
        return pa.RecordBatch.from_arrays([*(words.column(c) for c in ("block", "part", "names", "opened")), _one(seated)], ["block", "part", "names", "opened", "seated"])

    return do


def _figures(table: DataFrame, column: str) -> Row:
    """Over all names: the sum of a column, and how many values are above 0, 1, and 2."""

    def do(row: pa.RecordBatch) -> pa.RecordBatch:
        v = _flat(row, column)
        return pa.RecordBatch.from_pydict({"total": [float(v.sum())], "some": [int((v > 0).sum())], "one": [int((v == 1).sum())], "two": [int((v == 2).sum())]})

    names = ("total", "some", "one", "two")
    found = _each(table.where("block is null").select(column), do, "total double, some long, one long, two long")
    return found.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names)).first()


def score_texts(
    docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
    samples: int = 3, sweeps: int = 5,
) -> DataFrame:
    """Learn from the rows where ``learn`` (a condition on ``docs``) is true
    and score all rows. One row per row of ``docs``: its key, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``add_one`` (the
    log10 probability with add-one smoothed word counts), ``score`` (the
    model's log10 probability of the text) and ``perplexity``.

    Null counts as an empty text, which has one token, its end. When nothing is
    learned, every token is unknown.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    keep = partial(scratch.keep, tight=True)
    rows = docs.select(F.col(key), F.coalesce(learn, F.lit(False)), F.coalesce(text, F.lit("")).cast("binary"))
    key_type = rows.schema[0].dataType.simpleString()
    in_block = f"block long, keys array<{key_type}>, taught binary, sizes binary, names binary, tokens binary"
    texts = keep(rows.toDF("key", "taught", "text").mapInArrow(_to_blocks, in_block), by="block")
    parts = 1 + (texts.agg(F.sum(F.octet_length("tokens").cast("long"))).first()[0] or 0) // 4 // _PART

    told = keep(_add_up(_each(texts, _say_pairs(parts), _schema("n")), ["n"], once=True))
    lists = "counts binary, n binary, opened binary, served binary, customers binary, before binary, word binary"
    blocks = keep(_answered(texts, told, _count_pairs(parts), f"{in_block}, {lists}, one long, two long"), by="block")
    scratch.drop(texts, told)

    def say_words(block: pa.RecordBatch) -> pa.RecordBatch:
        return _say(_number(block), _flat(block, "names"), parts, **{c: _flat(block, c) for c in ("n", "opened", "served")})

    no_block = F.lit(None).cast("long")
    said = _each(blocks.select("block", "names", "n", "opened", "served"), say_words, _schema("n", "opened", "served"))
    settled = keep(_add_up(said.withColumn("block", no_block), ["n", "opened", "served"], listed=True))
    seated = keep(_each(blocks.where(F.octet_length("word") > 0).select("block", "names", "before", "word", "customers"), _first_tables, _SEATED), by="block")

    def count_up(seat_shared) -> DataFrame:
        said = _each(seated, _say_tables(parts), _schema("opened", "served"))
        return keep(_add_up(said.unionByName(settled.drop("n")), ["opened", "served"], listed=True, seat_shared=seat_shared))

    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    share = lambda r: float(min(0.95, max(0.05, r.one / max(1.0, r.one + 2 * r.two))))
    known = _figures(settled, "n")
    found = blocks.agg(total("one").alias("one"), total("two").alias("two")).first()
    totals = count_up(lambda part, served: np.minimum(served, 1))
    spread = _figures(totals, "served")
    n_train, n_words = int(known.total), known.some
    model = Restaurants(spread.total, n_words, n_words, share(found), share(spread))

    models, remembered = [], []
    for turn in range(samples + 1):
        last = [seated, *([] if totals in remembered else [totals])]
        seated = keep(_answered(seated, totals, _sample(model, sweeps, parts, turn), _SEATED), by="block")
        totals = count_up(_seat_shared(model, sweeps, turn))
        scratch.drop(*last)
        model = replace(model, customers=_figures(totals, "served").total, tables=_figures(totals, "shared").total)
        if turn:
            models.append(model)
            remembered.append(totals)

    # What each sample says of a context (its tables) and of a word (its customers in
    # the parent less the discount) goes to the blocks together with the word's count.
    said = _each(blocks.select("block", "names"), lambda block: _say(_number(block), _flat(block, "names"), parts), _schema())
    said = said.unionByName(settled.select("block", "part", "names", "n"), allowMissingColumns=True)
    columns = ["n"]
    for i, table in enumerate(remembered):
        columns += [f"opened_{i}", f"seated_{i}"]
        sample = _each(table.where("block is null"), _say_sample(model.shared_discount), _schema(*columns[-2:]))
        said = said.unionByName(sample, allowMissingColumns=True)
    of_words = keep(_add_up(said, columns))
    scratch.drop(settled, *remembered)

    def say_totals(block: pa.RecordBatch) -> pa.RecordBatch:
        names, before, word, total = (_flat(block, c) for c in ("names", "before", "word", "total"))
        return _say(_number(block), _name_pairs(names[before], names[word]), parts, tables=total / samples)

    sampled = _each(seated, say_totals, _schema("tables")).withColumn("block", no_block)
    of_pairs = keep(_add_up(_each(blocks.select("block", "sizes", "taught", "names", "tokens", "counts"), _ask_for_tables(parts), _schema("tables")).union(sampled), ["tables"]))
    scratch.drop(seated)
    return _answered(
        blocks.select("block", "keys", "sizes", "taught", "names", "tokens", "counts"), of_words.unionByName(of_pairs, allowMissingColumns=True),
        _score(models, n_train, n_words, key, parts),
        f"`{key}` {key_type}, n_tokens long, n_known long, train_tokens long, add_one double, score double, perplexity double",
    )
