"""Scores of texts under a hierarchical Pitman-Yor model of words after words.

Each word is a restaurant whose dishes are the words that follow it. A word that is ordered
again joins a table that serves it or opens a new one, and each new table orders its word in
the parent, one restaurant of all words. New tables there draw their word from a model of
letters: each context of two letters is a restaurant of its own; contexts that end in the
same letter share a parent, and all of these share the root. So rare pairs get the chances
of their words, and rare words those that their spelling deserves. Seatings are sampled by
Gibbs sweeps: the customers of a dish leave and are seated again, given all the others.
Chances of words are averaged over several sweeps.

Only sums by letter context, of which there can be no more than 2**24, reach the driver.
Texts are condensed in blocks. Words and pairs of words are dealt to parts, and each part
counts its own over all blocks. What blocks and parts ask each other travels as compressed
arrays, and answers come in the order of the questions, so that they need no keys. A block
asks only for pairs that other texts can have too. A pair that occurs once has one customer
at one table, so only repeated pairs are seated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_audit.llm.storage import saved

#: Bytes of text that a task condenses into one block.
BLOCK_BYTES = 12_000_000
CONCENTRATION = 1.0
TABLES, MASS = -1, -2  # keys of two sums beside those of the letter contexts


def columns(numbers: str, arrays: str) -> pa.Schema:
    """Columns of 64-bit numbers and of compressed arrays."""
    return pa.schema(dict.fromkeys(numbers.split(), pa.int64()) | dict.fromkeys(arrays.split(), pa.binary()))


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'bigint' if field.type == pa.int64() else 'binary'}" for field in schema)


NUMBERED = columns("part home size tokens", "codes words seen")
LISTED = columns("part home", "before word own")
COUNTED = columns("part home customers twice", "kinds places before word total tables")
JOINED = columns("part home", "codes as_before as_word")
OPENED = columns("part size customers once twice", "words seen count opened")
RATED = columns("part home", "codes seen opened chance")
SEATED = columns("part home", "total tables")


def squeezed(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    """Numbers, 32-bit integers by default, compressed by their lowest, next and further bytes."""
    size = np.dtype(kind).itemsize
    return zstandard.compress(numbers.astype(kind).view(np.uint8).reshape(-1, size).T.tobytes())


def unsqueezed(data: bytes, kind: str = "<i4") -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0]


def answers_in(rows: pa.Table, name: str, kind: str = "<i8") -> np.ndarray:
    """The arrays of a column one after another, by part."""
    parts = np.argsort(rows["part"].to_numpy())
    arrays = rows[name].to_pylist()
    return np.concatenate([unsqueezed(arrays[row], kind) for row in parts] or [np.zeros(0, kind)])


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, and the places where it does."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    return zip(parts.tolist(), np.split(order, starts[1:]))


def dealt(rows: DataFrame, by: str, parts: int):
    """The rows grouped by a column, in as many tasks as there are parts."""
    return rows.repartition(parts, by).groupBy(by)


def condensed(schema: pa.Schema, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of documents: a row with all tokens by number, and rows with distinct words by part.

        The words come with their counts in training texts. The end of a text is the empty word.
        """
        number = TaskContext.get().partitionId() << 32
        ids, training, tokens, words, size = [], [], [], {}, 0

        def block() -> pa.RecordBatch:
            every, lengths = np.concatenate(tokens), [len(t) for t in tokens]
            # Frequent words get small numbers, which compress well.
            order = np.argsort(-np.bincount(every), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            every, names = rank[every], np.array(list(words), object)[order]
            part = np.fromiter(map(crc32, names), np.int64, len(names)) % parts
            counts = np.bincount(every[np.repeat(training, lengths)], minlength=len(names))
            text = {"ids": ids, "training": training, "ends": np.cumsum(lengths).tolist(), "tokens": squeezed(every), "parts": squeezed(part)}
            rows = [{"block": number, **text}]
            for at, here in by_part(part):
                rows.append({"block": number, "part": at, "words": zstandard.compress(b" ".join(names[here])), "counts": squeezed(counts[here])})
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for row in range(batch.num_rows):
                text = (batch[1][row].as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                text.append(b"")
                tokens.append(np.array([words.setdefault(word, len(words)) for word in text], np.int32))
                ids.append(batch[0][row].as_py())
                training.append(bool(batch[2][row].as_py()))
                size += sum(map(len, text))
                if size > BLOCK_BYTES:
                    yield block()
                    number += 1
                    ids, training, tokens, words, size = [], [], [], {}, 0
        if ids:
            yield block()

    return condense


def number_words(listed: pa.Table) -> pa.Table:
    """Numbers the words of a part by falling count, and gives each block the codes of its words.

    A code is 0 for a word that no training text has, else twice the number, plus 2, and
    plus 1 if no other block has the word. The row without a block lists the learned words.
    """
    lists = [zstandard.decompress(words).split(b" ") for words in listed["words"].to_pylist()]
    counts = np.concatenate([unsqueezed(data) for data in listed["counts"].to_pylist()])
    distinct = pa.array([word for words in lists for word in words], pa.binary()).dictionary_encode()
    place = distinct.indices.to_numpy()
    seen = np.bincount(place, counts).astype(np.int64)
    order = np.argsort(-seen, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    codes = np.where(seen > 0, 2 * number + 2 + (np.bincount(place) == 1), 0)[place]
    part, learned = listed["part"][0].as_py(), order[: np.count_nonzero(seen)]
    codes = np.split(codes, np.cumsum([len(words) for words in lists])[:-1])
    rows = [{"part": part, "home": home, "codes": squeezed(c, "<i8")} for home, c in zip(listed["block"].to_pylist(), codes)]
    words = zstandard.compress(b" ".join(distinct.dictionary.take(pa.array(learned)).to_pylist()))
    rows.append({"part": part, "words": words, "seen": squeezed(seen[learned], "<i8"), "size": len(learned), "tokens": int(seen.sum())})
    return pa.Table.from_pylist(rows, NUMBERED)


def spelled(words: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each letter and the end of each word its context and itself in one number, and the word.

    The words stand with a space between each two.
    """
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")), len(words))
    word = np.repeat(np.arange(size), np.diff(ends, prepend=-1))
    letters = np.frombuffer(b"  " + words.replace(b" ", b"  ") + b" ", np.uint8).astype(np.int64)
    place = np.arange(len(word)) + word + 2
    return letters[place - 2] << 16 | letters[place - 1] << 8 | letters[place], word


def seated(customers: np.ndarray, mass: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables for the customers of each dish, who arrive one after another.

    `mass` is the weight of a new table. When many have come, the next sixteenth arrives
    at once, since hardly any of them open tables.
    """
    tables = (customers > 0).astype(np.int64)
    here, left = 1, np.flatnonzero(customers > 1)
    while len(left):
        group = max(1, here // 16)
        arriving = np.minimum(customers[left] - here, group)
        tables[left] += random.binomial(arriving, mass[left] / (mass[left] + here - discount * np.minimum(tables[left], here)))
        here += group
        left = left[customers[left] > here]
    return tables


def discount_of(once: int, twice: int) -> float:
    """The usual estimate from the numbers of dishes with one and with two customers."""
    return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))


class Letters:
    """The restaurants of letters: chances of the letters seen in each context."""

    def __init__(self, contexts: np.ndarray, customers: np.ndarray, before: Letters | None, random: np.random.Generator):
        """Seats the customers given the chances that the last sweep left in the parents."""
        self.keys = [contexts, np.unique(contexts & 0xFFFF), np.unique(contexts & 0xFF)]
        levels = []
        for level, keys in enumerate(self.keys):
            parent = keys & (0xFFFF, 0xFF, 0)[level]
            base = before.chance(level + 1, parent) if before and level < 2 else np.full(len(keys), 1 / 256)
            house = np.unique(keys >> 8, return_inverse=True)[1]
            discount = discount_of(np.count_nonzero(customers == 1), np.count_nonzero(customers == 2))
            open_tables = np.bincount(house)[house]
            tables = seated(customers, (CONCENTRATION + discount * open_tables) * base, discount, random)
            levels.append((keys, parent, house, customers, tables, discount))
            if level < 2:
                customers = np.bincount(np.searchsorted(self.keys[level + 1], parent), tables).astype(np.int64)
        self.chances: list[np.ndarray] = [np.zeros(0)] * 3
        for level in (2, 1, 0):
            keys, parent, house, customers, tables, discount = levels[level]
            base = self.chance(level + 1, parent) if level < 2 else np.full(len(keys), 1 / 256)
            total, opened = np.bincount(house, customers)[house], np.bincount(house, tables)[house]
            new = (CONCENTRATION + discount * opened) * base
            self.chances[level] = (customers - discount * tables + new) / (CONCENTRATION + total)

    def chance(self, level: int, keys: np.ndarray) -> np.ndarray:
        return self.chances[level][np.searchsorted(self.keys[level], keys)]

    def by_context(self) -> np.ndarray:
        """The logarithm of each letter's chance, by context and letter."""
        table = np.zeros(1 << 24)
        table[self.keys[0]] = np.log(self.chances[0])
        return table


def chances_of(contexts: np.ndarray, word: np.ndarray, size: int, table: np.ndarray) -> np.ndarray:
    """The chances of spelled words."""
    return np.exp(np.bincount(word, table[contexts], size))


@dataclass
class Sample:
    """One sampled state: the letters, the tables of the words, and the words' share of all spellings."""

    letters: Letters
    tables: float
    mass: float


@dataclass
class WordModel:
    tokens: int
    words: int
    discount: float
    samples: list[Sample]

    def new_table(self, tables: float) -> float:
        return CONCENTRATION + self.discount * tables

    def unknown(self) -> float:
        """The chance of any word that wasn't learned: all of them count as one."""
        shares = [self.new_table(s.tables) * max(1 - s.mass, 1e-12) for s in self.samples]
        return float(np.mean(shares or [1.0])) / (CONCENTRATION + self.tokens)

    def chances(self, words: bytes, counts: np.ndarray, random: np.random.Generator) -> np.ndarray:
        found, letters = np.zeros(len(counts)), spelled(words, len(counts))
        for sample in self.samples:
            new = self.new_table(sample.tables) * chances_of(*letters, len(counts), sample.letters.by_context())
            found += counts - self.discount * seated(counts, new, self.discount, random) + new
        return found / max(1, len(self.samples)) / (CONCENTRATION + self.tokens)


def fit_words(learned: DataFrame, burn_in: int = 2, samples: int = 3) -> WordModel:
    """A model of the words in the parts that `open_tables` returns."""
    sums = (F.coalesce(F.sum(name), F.lit(0)) for name in ("customers", "size", "once", "twice"))
    tokens, words, once, twice = learned.agg(*sums).first()
    model = WordModel(tokens, words, discount_of(once, twice), [])
    letters, tables = None, words
    random = np.random.default_rng(0)
    for sweep in range(burn_in + samples + 1 if words else 0):

        def seat(batches: Iterator[pa.RecordBatch], letters=letters, tables=tables, sweep=sweep) -> Iterator[pa.RecordBatch]:
            customers, sums = np.zeros(1 << 24), np.zeros(2)
            table = letters.by_context() if letters else None
            for batch in batches:
                for part, words, counts in zip(*(batch[name].to_pylist() for name in ("part", "words", "count"))):
                    counts = unsqueezed(counts, "<i8")
                    contexts, word = spelled(zstandard.decompress(words), len(counts))
                    opened, chances = np.ones(len(counts), np.int64), np.zeros(len(counts))
                    if letters:
                        chances = chances_of(contexts, word, len(counts), table)
                        random = np.random.default_rng([sweep, part])
                        opened = seated(counts, model.new_table(tables) * chances, model.discount, random)
                    np.add.at(customers, contexts, opened[word].astype(float))
                    sums += opened.sum(), chances.sum()
            keys = np.flatnonzero(customers)
            values = {"context": np.append(keys, [TABLES, MASS]), "customers": np.append(customers[keys], sums)}
            yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in values.items()})

        sums = learned.select("part", "words", "count").mapInArrow(seat, "context bigint, customers double")
        found = sums.groupBy("context").agg(F.sum("customers").alias("customers")).toPandas().sort_values("context")
        mass, tables = found["customers"].iloc[:2]
        if sweep > burn_in:
            model.samples.append(Sample(letters, tables, mass))
        letters = Letters(found["context"].to_numpy()[2:], found["customers"].to_numpy()[2:].astype(np.int64), letters, random)
    return model


class Pairs:
    """The distinct pairs of a token and the one before it in a block.

    All texts end with the same token, which so stands before the first word of each.
    `pair` has each token's pair, `own` how often each occurs in training texts. `asked` are
    the pairs to ask for, by the part `to` that counts them, then by `keys`: those that other
    blocks can have too, and those repeated here.
    """

    def __init__(self, block: pa.Table, numbers: pa.Table, parts: int):
        self.tokens, part = unsqueezed(block["tokens"][0].as_py()), unsqueezed(block["parts"][0].as_py()).astype(np.int64)
        self.words = np.argsort(part, kind="stable")  # in the order of the answers
        codes = np.empty(len(part), np.int64)
        codes[self.words] = answers_in(numbers, "codes")
        pairs, self.pair = np.unique(np.roll(self.tokens, 1).astype(np.int64) * len(part) + self.tokens, return_inverse=True)
        training, ends = (block[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("training", "ends"))
        self.own = np.bincount(self.pair[np.repeat(training, np.diff(ends, prepend=0))], minlength=len(pairs))
        self.before, self.word = np.divmod(pairs, len(part))
        known, shared = codes > 0, codes & 1 == 0
        asked = known[self.before] & known[self.word] & (shared[self.before] & shared[self.word] | (self.own > 1))
        asked = np.flatnonzero(asked)
        number = (codes // 2 - 1) * parts + part
        keys = number[self.before[asked]] << 32 | number[self.word[asked]]
        to = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % parts
        order = np.lexsort((keys, to))
        self.asked, self.keys, self.to = asked[order], keys[order], to[order]


def squeezed_pairs(keys: np.ndarray) -> dict[str, bytes]:
    """Sorted pairs as differences of the words before, and the words."""
    return {"before": squeezed(np.diff(keys >> 32, prepend=0), "<i8"), "word": squeezed(keys & 0xFFFFFFFF, "<i8")}


def words_of(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unsqueezed(row["before"], "<i8")), unsqueezed(row["word"], "<i8")


def count_pairs(listed: pa.Table) -> pa.Table:
    """Counts the pairs of a part over all blocks.

    Tells each block for each pair it asked for whether it occurs never, once or more often
    (0, 1, 2), and where repeated ones stand in the row without a block, which lists these.
    """
    rows, part = listed.select(["before", "word"]).to_pylist(), listed["part"][0].as_py()
    keys = [before << 32 | word for before, word in map(words_of, rows)]
    own = np.concatenate([unsqueezed(data) for data in listed["own"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, own).astype(np.int64)
    repeated = total > 1
    kinds, places = np.minimum(total, 2), np.cumsum(repeated) - 1
    found = []
    for home, here in zip(listed["home"].to_pylist(), np.split(place, np.cumsum([len(k) for k in keys])[:-1])):
        kind = kinds[here]
        found.append({"part": part, "home": home, "kinds": squeezed(kind), "places": squeezed(np.diff(places[here[kind == 2]], prepend=0))})
    total = total[repeated]
    sums = {"customers": int(total.sum()), "twice": int(np.count_nonzero(total == 2))}
    tables = squeezed(np.ones(len(total)), "<i8")  # at first all customers of a pair share one
    found.append({"part": part, **squeezed_pairs(distinct[repeated]), "total": squeezed(total, "<i8"), "tables": tables, **sums})
    return pa.Table.from_pylist(found, COUNTED)


def open_tables(words: pa.Table, joined: pa.Table) -> pa.Table:
    """The words of a part with the customers they have, and the tables opened after them.

    Each customer but those who joined a table has opened one.
    """
    row = words.to_pylist()[0]
    seen = unsqueezed(row["seen"], "<i8")
    count, opened = seen.copy(), seen.copy()
    for asked in joined.to_pylist():
        number = unsqueezed(asked["codes"], "<i8") // 2 - 1
        count[number] -= unsqueezed(asked["as_word"], "<i8")
        opened[number] -= unsqueezed(asked["as_before"], "<i8")
    found = {name: row[name] for name in ("part", "words", "seen", "size")}
    found |= {"count": squeezed(count, "<i8"), "opened": squeezed(opened, "<i8"), "customers": int(count.sum())}
    found |= {"once": int(np.count_nonzero(count == 1)), "twice": int(np.count_nonzero(count == 2))}
    return pa.Table.from_pylist([found], OPENED)


def rated(words: DataFrame, asked: DataFrame, model: WordModel, parts: int) -> DataFrame:
    """Answers to all who ask for words: how often each was seen, the tables opened after it, and its chance."""
    unknown = model.unknown()

    def rate(words: pa.Table, asked: pa.Table) -> pa.Table:
        row = words.to_pylist()[0]
        seen, count, opened = (unsqueezed(row[name], "<i8") for name in ("seen", "count", "opened"))
        chances = model.chances(zstandard.decompress(row["words"]), count, np.random.default_rng([99, row["part"]]))
        # Words that were not learned have the number -1.
        seen, opened, chances = np.append(seen, 0), np.append(opened, 0), np.append(chances, unknown).astype("<f4")
        answers = []
        for question in asked.to_pylist():
            number = unsqueezed(question["codes"], "<i8") // 2 - 1
            answer = {"seen": squeezed(seen[number], "<i8"), "opened": squeezed(opened[number], "<i8"), "chance": squeezed(chances[number], "<f4")}
            answers.append({name: question[name] for name in ("home", "part", "codes")} | answer)
        return pa.Table.from_pylist(answers, RATED)

    return dealt(words, "part", parts).cogroup(dealt(asked, "part", parts)).applyInArrow(rate, ddl(RATED))


def fit_pairs(learned: DataFrame, repeated: DataFrame, tokens: int, parts: int, sweeps: int = 2) -> tuple[DataFrame, DataFrame, WordModel, float]:
    """Seats words by the word before them.

    `learned` has the words of each part, `repeated` the pairs that occur more than once.
    Returns the words with the tables opened after them, the pairs with their tables, the
    model of words and the discount of pairs.
    """
    total, twice = repeated.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("customers", "twice"))).first()
    discount = discount_of(tokens - total, twice)

    def words_in(row: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of the pairs, and the places of both words of each pair among them."""
        before, word = words_of(row)
        distinct, place = np.unique(np.concatenate([before, word]), return_inverse=True)
        return distinct, place[: len(word)], place[len(word) :]

    def join_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For the words of the pairs, how many customers joined a table of or after them."""
        for batch in batches:
            for row in batch.to_pylist():
                distinct, before, word = words_in(row)
                joined = unsqueezed(row["total"], "<i8") - unsqueezed(row["tables"], "<i8")
                sums = {"as_before": np.bincount(before, joined, len(distinct)), "as_word": np.bincount(word, joined, len(distinct))}
                for part, here in by_part(distinct % parts):
                    values = {"codes": squeezed(distinct[here] // parts * 2 + 2, "<i8")} | {name: squeezed(s[here], "<i8") for name, s in sums.items()}
                    yield pa.RecordBatch.from_pylist([{"part": part, "home": row["part"], **values}], JOINED)

    seats = repeated.select("part", "before", "word", "total", "tables")
    for sweep in range(sweeps + 1):
        joined = seats.mapInArrow(join_tables, ddl(JOINED))
        words = dealt(learned, "part", parts).cogroup(dealt(joined, "part", parts)).applyInArrow(open_tables, ddl(OPENED))
        words = saved(words, "word-tables")
        if sweep == sweeps:
            return words, seats, fit_words(words), discount
        model = fit_words(words, burn_in=0, samples=1)

        def seat(pairs: pa.Table, answers: pa.Table) -> pa.Table:
            row = pairs.to_pylist()[0]
            distinct, before, word = words_in(row)
            order = np.argsort(distinct % parts, kind="stable")
            opened, chance = np.empty(len(order)), np.empty(len(order))
            opened[order], chance[order] = answers_in(answers, "opened"), answers_in(answers, "chance", "<f4")
            mass = (CONCENTRATION + discount * opened[before]) * chance[word]
            tables = seated(unsqueezed(row["total"], "<i8"), mass, discount, np.random.default_rng([sweep, row["part"], 1]))
            return pa.Table.from_pylist([row | {"tables": squeezed(tables, "<i8")}], pairs.schema)

        answers = rated(words, joined, model, parts).drop("codes", "seen")
        seats = dealt(seats, "part", parts).cogroup(dealt(answers, "home", parts)).applyInArrow(seat, seats.schema)
        seats = saved(seats, "pair-tables")


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts, learned from those where `training` is true.

    A text's tokens are its words, with A-Z in lower case, and one end; a null text has an
    end alone. Each token's chance depends on the one before it; before the first word stands
    an end. All words that no training text has count as one unknown word. Returns the
    key, `training`, `n_tokens`, `n_known` (tokens that were learned), `train_tokens`,
    `score` (of the model) and `base_score` (of word counts plus one). The perplexity of a
    text is ``10 ** (-score / n_tokens)``. Other columns are left out; repeated rows are
    scored like others, and without training texts every token is unknown.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, text, F.coalesce(training, F.lit(False)).alias("training"))
    arrow_key = pa.schema(docs.select(key).limit(0).toArrow().schema).field(0).type
    lists = {"ids": pa.list_(arrow_key), "training": pa.list_(pa.bool_()), "ends": pa.list_(pa.int64())}
    schema = pa.schema({"block": pa.int64(), "part": pa.int64()} | lists | dict.fromkeys(("tokens", "parts", "words", "counts"), pa.binary()))
    blocks = saved(
        rows.mapInArrow(
            condensed(schema, parts),
            f"block bigint, part bigint, ids array<{key_type}>, training array<boolean>, ends array<bigint>, "
            "tokens binary, parts binary, words binary, counts binary",
        ),
        "text-blocks",
    )
    texts = blocks.where("part IS NULL").select("block", "ids", "training", "ends", "tokens", "parts")
    listed = dealt(blocks.where("part IS NOT NULL").select("block", "part", "words", "counts"), "part", parts)
    numbered = saved(listed.applyInArrow(number_words, ddl(NUMBERED)), "word-counts")
    learned = numbered.where("home IS NULL").select("part", "words", "seen", "size", "tokens")
    asked = numbered.where("home IS NOT NULL").select("part", "home", "codes")
    tokens, words = learned.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()

    def list_pairs(block: pa.Table, numbers: pa.Table) -> pa.Table:
        pairs, home = Pairs(block, numbers, parts), block["block"][0].as_py()
        own = pairs.own[pairs.asked]
        rows = [
            {"part": part, "home": home, **squeezed_pairs(pairs.keys[here]), "own": squeezed(own[here])} for part, here in by_part(pairs.to)
        ]
        return pa.Table.from_pylist(rows, LISTED)

    pairs = dealt(texts.drop("ids"), "block", parts).cogroup(dealt(asked, "home", parts))
    pairs = dealt(pairs.applyInArrow(list_pairs, ddl(LISTED)), "part", parts)
    counted = saved(pairs.applyInArrow(count_pairs, ddl(COUNTED)), "pair-counts")
    found, seats, model, discount = fit_pairs(learned, counted.where("home IS NULL"), tokens, parts)

    def count_seats(seats: pa.Table, asked: pa.Table) -> pa.Table:
        total, tables = (unsqueezed(seats[name][0].as_py(), "<i8") for name in ("total", "tables"))
        answers = []
        for question in asked.to_pylist():
            kinds, places = unsqueezed(question["kinds"]), np.cumsum(unsqueezed(question["places"]))
            customers, opened = kinds.astype(np.int64), np.minimum(kinds, 1).astype(np.int64)
            customers[kinds == 2], opened[kinds == 2] = total[places], tables[places]
            answers.append({"home": question["home"], "part": question["part"], "total": squeezed(customers, "<i8"), "tables": squeezed(opened, "<i8")})
        return pa.Table.from_pylist(answers, SEATED)

    of_pairs = counted.where("home IS NOT NULL").select("part", "home", "kinds", "places")
    of_pairs = dealt(seats.select("part", "total", "tables"), "part", parts).cogroup(dealt(of_pairs, "part", parts))
    of_pairs = of_pairs.applyInArrow(count_seats, ddl(SEATED))
    answers = rated(found, asked, model, parts).unionByName(of_pairs, allowMissingColumns=True)
    room = tokens + words + 1

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        of_word = answers["codes"].is_valid()
        of_words, of_pairs = answers.filter(of_word), answers.filter(pc.invert(of_word))
        pairs = Pairs(block, of_words, parts)
        customers, tables = pairs.own, np.minimum(pairs.own, 1)
        customers[pairs.asked], tables[pairs.asked] = answers_in(of_pairs, "total"), answers_in(of_pairs, "tables")
        counts, opened, chances = (np.empty(len(pairs.words)) for _ in range(3))
        counts[pairs.words], opened[pairs.words] = answers_in(of_words, "seen"), answers_in(of_words, "opened")
        chances[pairs.words] = answers_in(of_words, "chance", "<f4")
        new = (CONCENTRATION + discount * opened[pairs.before]) * chances[pairs.word]
        scores = np.log10((customers - discount * tables + new) / (CONCENTRATION + counts[pairs.before]))
        ends = block["ends"].combine_chunks().flatten().to_numpy()
        starts = np.concatenate([[0], ends[:-1]])
        return pa.table(
            {
                key: block["ids"].combine_chunks().flatten(),
                "training": block["training"].combine_chunks().flatten(),
                "n_tokens": ends - starts,
                "n_known": np.add.reduceat((counts > 0)[pairs.tokens].astype(np.int64), starts),
                "train_tokens": np.full(len(ends), tokens),
                "score": np.add.reduceat(scores[pairs.pair], starts),
                "base_score": np.add.reduceat(np.log10((counts + 1) / room)[pairs.tokens], starts),
            }
        )

    return dealt(texts, "block", parts).cogroup(dealt(answers, "home", parts)).applyInArrow(
        score,
        f"`{key}` {key_type}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, score double, base_score double",
    )
