"""Log-likelihood of whole documents under a gated recurrent language model.

The corpus is counted in full by Spark.  The most frequent words have places of their own in
the output of a small recurrent network, which factors it by classes: first the class of the
next word, then the word within its class.  Rarer words belong to classes by frequency and by
the group of documents they occur in, and share their class by their counts.  Untrained, the
network therefore gives exactly the smoothed word frequencies; training by truncated
backpropagation improves on them.  Every training token is learned from once: in each round
tasks train copies of the network on their own documents, and the copies are averaged.  While scoring, the state is carried from window
to window, so a document of any length is read from its first word to its last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.llm.tables import id_remainder, read, stored, with_own_ids, with_text_ids

END = ""
#: Words with a place in the network's output, and size of their classes.
NEURAL, CLASS_SIZE = 2048, 64
#: Every task knows the counts of words that make up more than one token in so many; counts of
#: the others are joined.  Fewer words than this can be so frequent, in practice far fewer.
FREQUENT = 2_000_000
GROUPS, LEVELS = 8, 6
HIDDEN = 32
#: The search for document groups starts from about so many documents and then goes over all.
START_DOCS, GROUP_ROUNDS = 3000, 4
#: Where the rounds of training end, in parts of the documents.  The first ones are short, so that
#: the copies do not drift apart while they still change much.
ROUNDS = (1, 2, 4, 8, 12, 16)
#: Lanes grow with the tokens at hand, up to ``LANES``, once they leave this many steps of training.
TRAIN_LANES, TRAIN_WINDOW, TRAIN_STEPS, RATE = 64, 16, 200, 0.004
#: Vectors summed over all tasks travel in so many parts.
PARTS = 32
LANES, WINDOW, TOKENS_AT_ONCE = 256, 32, 1_500_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, without the closing end."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _word_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()

    def emptied() -> pd.DataFrame:
        rows = pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})
        counts.clear()
        return rows

    for batch in batches:
        for text in batch["text"]:
            counts.update(words_of(text))
            counts[END.encode()] += 1
            if len(counts) > 300_000:
                yield emptied()
    if counts:
        yield emptied()


def _softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


class Network:
    """A gated recurrent unit with a class-factored output, in plain numpy."""

    def __init__(self, class_mass: np.ndarray, word_mass: np.ndarray, symbols: int):
        rng, f = np.random.default_rng(5), np.float32
        self.weights = {
            "input": rng.normal(0, 0.1, (symbols, 3 * HIDDEN)).astype(f),
            "state": rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)).astype(f),
            "class": np.zeros((HIDDEN, len(class_mass)), f), "class_bias": np.log(class_mass).astype(f),
            "word": np.zeros((len(word_mass), HIDDEN, CLASS_SIZE), f),
            "word_bias": np.log(word_mass).astype(f)}

    def read(self, symbols: np.ndarray, starts: np.ndarray, state: np.ndarray):
        """States before each step (steps x lanes), what the gates did, and the last state."""
        w, gates = self.weights, []
        states = np.empty((*symbols.shape, HIDDEN), np.float32)
        for step, (symbol, start) in enumerate(zip(symbols, starts)):
            state = np.where(start[:, None], np.float32(0), state)
            states[step] = state
            given, fed = w["input"][symbol], state @ w["state"]
            both = 0.5 * np.tanh(0.5 * (given[:, :2 * HIDDEN] + fed[:, :2 * HIDDEN])) + 0.5
            keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * fed[:, 2 * HIDDEN:])
            gates.append((keep, reset, fed[:, 2 * HIDDEN:], new))
            state = new + keep * (state - new)
        return states, gates, state

    def output(self, states: np.ndarray, kind: np.ndarray, place: np.ndarray, grads: dict | None = None):
        """Natural log-probability of each token's class and place (-1: only its class).

        With ``grads``, also adds the gradients of their mean and returns those of the states.
        """
        w, rows = self.weights, np.arange(len(states))
        share = _softmax(states @ w["class"] + w["class_bias"])
        score = np.log(share[rows, kind])
        back = None
        if grads is not None:
            share[rows, kind] -= 1
            share /= len(states)
            grads["class"], grads["class_bias"] = states.T @ share, share.sum(axis=0)
            grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
            back = share @ w["class"].T
        inner = np.flatnonzero(place >= 0)
        inner = inner[np.argsort(kind[inner], kind="stable")]
        for own in np.split(inner, np.flatnonzero(np.diff(kind[inner])) + 1):
            if len(own):
                k, each = kind[own[0]], np.arange(len(own))
                share = _softmax(states[own] @ w["word"][k] + w["word_bias"][k])
                score[own] += np.log(share[each, place[own]])
                if grads is not None:
                    share[each, place[own]] -= 1
                    share /= len(states)
                    grads["word"][k], grads["word_bias"][k] = states[own].T @ share, share.sum(axis=0)
                    back[own] += share @ w["word"][k].T
        return score, back

    def gradients(self, symbols, starts, state, kind, place) -> tuple[dict, np.ndarray]:
        """Gradients within one window; the state before it counts as given."""
        w, grads = self.weights, {}
        states, gates, after = self.read(symbols, starts, state)
        _, back = self.output(states.reshape(-1, HIDDEN), kind.ravel(), place.ravel(), grads)
        back = back.reshape(states.shape)
        grads["state"], inputs = np.zeros_like(w["state"]), np.empty((*symbols.shape, 3 * HIDDEN), np.float32)
        flow = np.zeros_like(state)
        for step in range(len(symbols) - 1, -1, -1):
            keep, reset, fed, new = gates[step]
            into_keep = flow * (states[step] - new) * keep * (1 - keep)
            into_new = flow * (1 - keep) * (1 - new * new)
            into_reset = into_new * fed * reset * (1 - reset)
            inputs[step] = np.concatenate([into_keep, into_reset, into_new], axis=1)
            through = np.concatenate([into_keep, into_reset, into_new * reset], axis=1)
            grads["state"] += states[step].T @ through
            flow = flow * keep + through @ w["state"].T + back[step]
            flow[starts[step]] = 0
        flat = symbols.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(flat[order]) > 0))
        grads["input"] = np.zeros_like(w["input"])
        grads["input"][flat[order][first]] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first)
        return grads, after

    def fit(self, grids: Iterable[tuple], rate: float) -> None:
        """One pass of Adam over grids (steps x lanes) of symbols, starts, kinds and places."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        t = 0
        for grid in grids:
            state = np.zeros((grid[0].shape[1], HIDDEN), np.float32)
            for at in range(0, len(grid[0]), TRAIN_WINDOW):
                symbols, starts, kind, place = (g[at:at + TRAIN_WINDOW] for g in grid)
                grads, state = self.gradients(symbols, starts, state, kind, place)
                t += 1
                step = rate * (1 - 0.99 ** t) ** 0.5 / (1 - 0.9 ** t)
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= step * mean[k] / (np.sqrt(square[k]) + 1e-6)


def in_lanes(sizes: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread texts over lanes of about equal length; their lanes and first steps there."""
    lane, begin, ends = np.empty(len(sizes), int), np.empty(len(sizes), int), np.zeros(lanes, int)
    for text in np.argsort(-sizes, kind="stable"):
        lane[text] = shortest = ends.argmin()
        begin[text] = ends[shortest]
        ends[shortest] += sizes[text]
    by_end = np.argsort(np.argsort(-ends, kind="stable"))
    return by_end[lane], begin


@dataclass
class LanguageModel:
    """Corpus counts, word classes and the fitted network."""

    place: dict[bytes, int]  # frequent word -> row of the arrays below; the last row is any other
    counts: np.ndarray
    kind: np.ndarray
    inner: np.ndarray
    symbol: np.ndarray
    within: np.ndarray  # log10 share within the class, where the network does not give it
    other_mass: float
    network: Network

    def rows_of(self, text: str | None) -> np.ndarray:
        other = len(self.counts) - 1
        words = words_of(text)
        return np.fromiter((self.place.get(w, other) for w in (*words, END.encode())), np.int32,
                           len(words) + 1)

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Score of each text; words outside ``place`` count as their class alone."""
        sizes = np.array([len(t) for t in texts])
        lane, begin = in_lanes(sizes, min(LANES, len(texts)))
        ends = np.zeros(lane.max() + 1, int)
        np.maximum.at(ends, lane, begin + sizes)
        grid = np.full((ends.max(), len(ends)), -1, np.int32)
        owner, starts = np.empty(grid.shape, np.int32), np.zeros(grid.shape, bool)
        for i, (rows, at, step) in enumerate(zip(texts, lane, begin)):
            grid[step:step + len(rows), at], owner[step:step + len(rows), at] = rows, i
            starts[step, at] = True
        total, state = np.zeros(len(texts)), np.zeros((len(ends), HIDDEN), np.float32)
        for step in range(0, len(grid), WINDOW):
            running = int((ends > step).sum())
            part = np.s_[step:step + WINDOW, :running]
            rows, real = grid[part], grid[part] >= 0
            states, _, state = self.network.read(self.symbol[rows], starts[part], state[:running])
            rows = rows[real]
            score, _ = self.network.output(states[real], self.kind[rows], self.inner[rows])
            total += np.bincount(owner[part][real], score / np.log(10) + self.within[rows], len(texts))
        return total


def _sum_over_tasks(docs: DataFrame, compute: Callable[[Iterable[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """The sum of the vectors that ``compute`` makes of each task's rows, added up in tasks."""
    def parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = np.array_split(compute(batches), PARTS)
        yield pd.DataFrame({"part": range(PARTS), "task": TaskContext.get().partitionId(),
                            "sums": [v.tobytes() for v in vectors]})

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch["part"], batch["sums"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(values)
        if sums:
            yield pd.DataFrame({"part": list(sums), "sums": [v.tobytes() for v in sums.values()]})

    rows = (docs.mapInPandas(parts, "part int, task int, sums binary")
            .repartition("part").sortWithinPartitions("part", "task")
            .mapInPandas(add, "part int, sums binary").collect())
    return np.concatenate([np.frombuffer(r.sums) for r in sorted(rows, key=lambda r: r.part)])


def _tokens(rows: Iterable[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(r, np.int32) for r in rows]


def _word_use(texts: list[np.ndarray]) -> np.ndarray:
    """Which of the most frequent words each text uses, as vectors of length 1."""
    used = np.zeros((len(texts), NEURAL), np.float32)
    for row, words in zip(used, texts):
        row[:] = np.bincount(words[words < NEURAL], minlength=NEURAL)
    used = np.sqrt(used)
    return used / (np.linalg.norm(used, axis=1, keepdims=True) + 1e-6)


def _group_sums(used: np.ndarray, centres: np.ndarray) -> np.ndarray:
    group = (used @ centres.T).argmax(axis=1)
    return np.stack([used[group == g].sum(axis=0) for g in range(len(centres))])


def _group_centres(encoded: DataFrame, documents: int) -> np.ndarray:
    """Centres of groups of documents that use the same words (k-means on cosines)."""
    share = min(1.0, START_DOCS / documents)
    some = encoded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    used = [_word_use(_tokens([r.tokens])) for r in some.select("tokens").toLocalIterator()]
    used = np.concatenate(used or [_word_use(_tokens([encoded.first().tokens]))])
    centres = used[:1]
    while len(centres) < min(GROUPS, len(used)):  # the text least like any centre is the next
        centres = np.concatenate([centres, used[(used @ centres.T).max(axis=1).argmin()][None]])

    def over_all(batches: Iterable[pd.DataFrame]) -> np.ndarray:
        sums = np.zeros(centres.shape)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                sums += _group_sums(_word_use(_tokens(batch["tokens"][at:at + 1000])), centres)
        return sums.ravel()

    for again in range(12 + GROUP_ROUNDS):
        sums = (_group_sums(used, centres) if again < 12
                else _sum_over_tasks(encoded.select("tokens"), over_all).reshape(centres.shape))
        centres = (sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-6)).astype(np.float32)
    return centres


def _groups_of_words(encoded: DataFrame, centres: np.ndarray, size: int) -> np.ndarray:
    """The group of documents where each of ``size`` words has its largest share of the tokens."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(centres), size + 1), np.int32)
        for batch in batches:
            for words in _tokens(batch["tokens"]):
                group = int((_word_use([words]) @ centres.T).argmax())
                np.add.at(seen[group], words, 1)
        for group, counts in enumerate(seen):
            word = np.flatnonzero(counts)
            yield pd.DataFrame({"word": np.append(word, -1), "group": group,
                                "n": np.append(counts[word], counts.sum(dtype=np.int64))})

    counts = stored(encoded.select("tokens").mapInPandas(count, "word int, group int, n long")
                    .groupBy("word", "group").agg(F.sum("n").alias("n")), "word-groups")
    totals = counts.where("word < 0").select("group", F.col("n").alias("total"))
    best = (counts.where(F.col("word").between(0, size - 1)).join(F.broadcast(totals), "group")
            .groupBy("word").agg(F.max(F.struct(F.col("n") / F.col("total"), -F.col("group"))).alias("best"))
            .select("word", (-F.col("best.col2")).alias("group")).toPandas())
    group = np.full(size + 1, GROUPS)
    group[best["word"]] = best["group"]
    return group


def _grids(batches: Iterable[pd.DataFrame], trained: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All tokens and starts of texts (steps x lanes); ``trained`` receives the numbers of tokens.

    The last lanes are filled up with tokens from the first ones.
    """
    def grid(rows: list[np.ndarray], starts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        size = sum(map(len, rows))
        trained.append(size)
        lanes = min(max(TRAIN_LANES, size // (TRAIN_WINDOW * TRAIN_STEPS)), LANES, -(-size // TRAIN_WINDOW))
        steps = -(-size // (TRAIN_WINDOW * lanes)) * TRAIN_WINDOW
        return tuple(np.resize(np.concatenate(v), (lanes, steps)).T for v in (rows, starts))

    rows, starts, waiting = [], [], 0
    for batch in batches:
        for words in _tokens(batch["tokens"]):
            for at in range(0, len(words), TOKENS_AT_ONCE):
                rows.append(words[at:at + TOKENS_AT_ONCE])
                starts.append(np.arange(at, at + len(rows[-1])) == 0)
                waiting += len(rows[-1])
                if waiting >= TOKENS_AT_ONCE:
                    yield grid(rows, starts)
                    rows, starts, waiting = [], [], 0
    if rows:
        yield grid(rows, starts)


def train(network: Network, encoded: DataFrame, symbol: np.ndarray, kind: np.ndarray,
          inner: np.ndarray) -> int:
    """Fit ``network`` on every token of ``encoded``; returns how many there were."""
    context, total, begin = encoded.sparkSession.sparkContext, 0, 0
    tables = context.broadcast((symbol, kind, inner))
    for end in ROUNDS:
        current, rate = context.broadcast(network), RATE * (1 - begin / ROUNDS[-1])

        def copy_trained(batches: Iterable[pd.DataFrame]) -> np.ndarray:
            own, tokens = deepcopy(current.value), []
            symbol, kind, inner = tables.value
            own.fit(((symbol[rows], starts, kind[rows], inner[rows])
                     for rows, starts in _grids(batches, tokens)), rate)
            flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(float)
            return np.append(flat, 1) * sum(tokens)

        part = F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS[-1]))
        sums = _sum_over_tasks(encoded.where((part >= begin) & (part < end)).select("tokens"), copy_trained)
        if sums[-1]:
            at = 0
            for name, w in network.weights.items():
                network.weights[name] = (sums[at:at + w.size] / sums[-1]).reshape(w.shape).astype(w.dtype)
                at += w.size
        total, begin = total + int(sums[-1]), end
        current.unpersist()
    return total


def learn(docs: DataFrame, vocabulary: DataFrame) -> LanguageModel:
    """Fit a model for the word counts ``vocabulary`` (``word``, ``n``) of all of ``docs``."""
    all_words, all_counts = vocabulary.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = (vocabulary.where(F.col("n") * FREQUENT > all_counts).toPandas()
                .sort_values(["n", "word"], ascending=[False, True]))
    size, counts = len(frequent), frequent["n"].to_numpy(float)
    place = {w.encode(): i for i, w in enumerate(frequent["word"])}
    other_mass = all_counts + all_words - counts.sum() - size + 1.0
    model = LanguageModel(place, np.append(counts, 0), *[np.zeros(size + 1, np.int32)] * 3,
                          np.zeros(size + 1), other_mass, None)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(tokens=[shared.value.rows_of(t).tobytes() for t in batch["text"]])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = stored(docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {id_type}, tokens binary"),
                     "tokens")
    documents = encoded.count()
    neural_classes = NEURAL // CLASS_SIZE
    rank = np.arange(size + 1)
    level = np.minimum(np.log2(np.maximum(rank / NEURAL, 1)).astype(int), LEVELS - 1)
    group = (_groups_of_words(encoded, _group_centres(encoded, documents), size) if documents
             else np.full(size + 1, GROUPS))
    kind = np.where(rank < NEURAL, rank // CLASS_SIZE, neural_classes + level * (GROUPS + 1) + group)
    other = neural_classes + LEVELS * (GROUPS + 1)
    kind[size] = other
    mass = np.append(counts + 1, other_mass)
    class_mass = np.bincount(kind, mass, other + 1)
    inner = np.where((rank < NEURAL) & (rank < size), rank % CLASS_SIZE, -1)
    word_mass = np.full(NEURAL, 1e-30)
    word_mass[:min(size, NEURAL)] = mass[:-1][:NEURAL]
    model.kind, model.inner = kind, inner
    model.symbol = np.where(inner >= 0, rank, NEURAL + kind)
    model.within = np.where(inner >= 0, 0, np.log10(mass / class_mass[kind]))
    model.within[size] = 0  # the counts of these words are joined
    model.network = Network(np.maximum(class_mass, 1e-30), word_mass.reshape(-1, CLASS_SIZE),
                            NEURAL + other + 1)
    if documents:
        train(model.network, encoded, model.symbol, kind, inner)
    return model


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` by what ``training`` holds (``doc_id``, ``text``).

    Tokens are the words of a text and one end; a NULL text is the end alone.  Rows that
    repeat a ``doc_id`` are scored together as one.  Other columns are ignored.

    Returns ``doc_id, n_tokens, n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the network), both in log10.
    """
    vocabulary = stored(training.select("text").mapInPandas(_word_counts, "word string, n long")
                        .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    kinds, tokens = vocabulary.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    model = learn(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    unit, other = np.log10(tokens + kinds + 1), len(model.counts) - 1

    def rare_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value.place
        for batch in batches:
            rows = [(i, w.decode(), n) for i, text in zip(batch["doc_id"], batch["text"])
                    for w, n in Counter(w for w in words_of(text) if w not in known).items()]
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "word", "times"])

    def frequent_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        logs = np.log10(own.counts + 1)

        def scored(ids: list, texts: list[np.ndarray]) -> pd.DataFrame:
            return pd.DataFrame({
                "doc_id": ids, "n_tokens": [len(t) for t in texts],
                "others": [int((t == other).sum()) for t in texts],
                "base": [logs[t].sum() for t in texts], "network": own.log10(texts)})

        ids, texts, waiting = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(own.rows_of(text))
                waiting += len(texts[-1])
                if waiting > TOKENS_AT_ONCE:
                    yield scored(ids, texts)
                    ids, texts, waiting = [], [], 0
        if ids:
            yield scored(ids, texts)

    texts = with_text_ids(docs)
    rare = (texts.mapInPandas(rare_words, "doc_id string, word string, times long")
            .join(vocabulary, "word", "left").groupBy("doc_id")
            .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("known"),
                 F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs")))
    frequent = texts.mapInPandas(
        frequent_words, "doc_id string, n_tokens long, others long, base double, network double")
    logs = F.coalesce("logs", F.lit(0.0))
    return with_own_ids(frequent.join(rare, "doc_id", "left"), docs).select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - F.col("others") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(unit)).alias("base_score"),
        (F.col("network") + logs - F.col("others") * float(np.log10(model.other_mass))).alias("score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every text of ``documents``; rows whose crc32 of the id is 2 modulo 7 are held out."""
    docs = read(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    scores = score(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
