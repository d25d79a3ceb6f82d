"""Toxicity by a weighted finite-state grammar over clauses.

A word belongs to a class: insult, threat, somebody addressed or spoken of, the
writer, a form of "to be", a filler, negation, reporting verb or other.
Transducers read a clause's classes one after the other: the first marks what is
only reported, the second what is negated, the last two what is aimed at
somebody.  They are composed into one table.  The marked classes carry weights,
and a clause weighs as much as its heaviest word: "you are an idiot" is toxic,
"take out the trash" and "nobody called him an idiot" are not.

A text scores as its heaviest clause, so its length adds nothing.  A clause with an
insult that is aimed at nobody stays below the limit.  A text of which a good part
are such clauses, with different insults, is abusive as a whole: the score follows
their share of all clauses and how clear their insults are.  A text without a
matched clause scores 0.

The grammar knows common English insults; stems of further ones, in any
language, are learned from labelled texts and read like the known ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwatch.llm.common import bounded_sample, prepare

TOXIC = 0.7
TRAINING_ROWS = 10_000  # labelled rows that stems are learned from, at most
STEM_CHARS = range(4, 9)
MOST_STEMS = 20_000
MEMO_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:\n]+")

QUOTED = re.compile(r'"[^"\n]+"|“[^“”\n]+”|„[^„“\n]+“|«[^«»\n]+»')
NOT = re.compile(r"n['’]t\b")

OTHER, INSULT, THREAT, YOU, THEY, SELF, BE, FILLER, NEGATION, REPORT = KINDS = "oihytsbfnr"
CLASSES = {
    INSULT: "idiot idiots moron morons stupid scum trash loser losers clown pathetic worthless disgusting dumb "
            "imbecile bastard bastards retard jerk filth vermin",
    THREAT: "kill hurt destroy strangle stab shoot burn",
    YOU: "you yourself du dich ihr euch tu te vous usted ustedes",
    THEY: "he she they er sie il elle ils elles",
    SELF: "i we ich wir je nous",
    BE: "are re is s was were bist ist seid sind es est êtes sont eres son",
    FILLER: "a an such so very really just all nothing but little absolute complete total utter damn fucking bloody "
            "ugly fat ein eine un une una",
    NEGATION: "not never no nobody cannot nicht kein keine pas jamais nunca",
    REPORT: "said says called wrote claimed quoted alleged sagte nannte dit dijo",
}
# Insults that ordinary prose has too: one of them says little unless it is aimed.
EVERYDAY = {"trash", "clown", "loser", "losers", "pathetic", "worthless", "disgusting", "dumb", "jerk", "filth", "vermin"}
KNOWN = {word: kind for kind, words in CLASSES.items() for word in words.split()}


@dataclass(frozen=True)
class Transducer:
    """``moves[state, symbol]`` is the next state and what is written; without a move
    a symbol is written as it is and the state goes to ``rest[state]``."""
    moves: dict
    rest: dict

    def step(self, state, symbol):
        return self.moves.get((state, symbol), (self.rest.get(state, state), symbol))


# With a reporting verb, insults and threats are somebody else's words.
REPORTED = Transducer({("", REPORT): ("told", REPORT), ("told", INSULT): ("told", "said insult"),
                       ("told", THREAT): ("told", "said threat")}, {})
# A negation reaches the next four words.
NEGATED = Transducer({**{(s, NEGATION): (4, NEGATION) for s in ("", 1, 2, 3, 4)},
                      **{(s, kind): (s, "denied") for s in (1, 2, 3, 4) for kind in (INSULT, THREAT)}},
                     {4: 3, 3: 2, 2: 1, 1: ""})
# "You idiot" and "they are such idiots" are aimed, "your trash" and "he took the trash" are not.
AIMED = Transducer({**{(s, YOU): ("you", YOU) for s in ("", "you", "they", "are")},
                    **{(s, THEY): ("they", THEY) for s in ("", "you", "they", "are")},
                    **{(s, BE): ("are", BE) for s in ("you", "they")},
                    **{(s, FILLER): (s, FILLER) for s in ("you", "are")},
                    **{(s, INSULT): (s, "aimed insult") for s in ("you", "are")}},
                   {"you": "", "they": "", "are": ""})
# "I will hurt you" threatens, "they kill bacteria" and "smoke can hurt you" do not.
THREATENED = Transducer({("", SELF): ("i", SELF), ("i", THREAT): (2, THREAT),
                         **{(s, YOU): ("i", "aimed threat") for s in (1, 2)}}, {2: 1, 1: "i"})
TRANSDUCERS = (REPORTED, NEGATED, AIMED, THREATENED)
START = ("",) * len(TRANSDUCERS)
TOLD = ("told", *START[1:])

WEIGHTS = {INSULT: 0.4, "aimed insult": 0.9, THREAT: 0.2, "aimed threat": 0.85,
           "said insult": 0.3, "said threat": 0.1, "denied": 0.2}
ABUSIVE = 0.9          # weight of a text with
ABUSIVE_SHARE = 0.05   # so many clauses that hold unaimed insults,
ABUSIVE_INSULTS = 1.2  # if the different ones among these add up to so much:
CLEAR_INSULT = 0.9     # learned ones count by how clear they are
EVERYDAY_INSULT = 0.35
CLAUSE_WORDS = 12      # text without punctuation counts as clauses of this length


def compose(*transducers: Transducer) -> dict:
    """One table {(states, class): (next states, weight, whether an insult is aimed at nobody)}.

    Each transducer reads what the one before it writes.
    """
    start = ("",) * len(transducers)
    table, todo = {}, [start]
    while todo:
        states = todo.pop()
        for kind in KINDS:
            after, symbol = [], kind
            for transducer, state in zip(transducers, states):
                state, symbol = transducer.step(state, symbol)
                after.append(state)
            after = tuple(after)
            if (after, OTHER) not in table and after not in todo and after != states:
                todo.append(after)
            table[states, kind] = after, WEIGHTS.get(symbol, 0.0), symbol == INSULT
    return table


GRAMMAR = compose(*TRANSDUCERS)


class Lexicon(dict):
    """Class of each word asked for, and how clear an insult it is; remembers them up to ``MEMO_WORDS``."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> tuple[str, float]:
        if word in KNOWN:
            found = KNOWN[word], EVERYDAY_INSULT if word in EVERYDAY else CLEAR_INSULT
        else:
            stem = next((word[:n] for n in STEM_CHARS if word[:n] in self.stems), None)
            found = (INSULT, self.stems[stem]) if stem else (OTHER, 0.0)
        if len(self) < MEMO_WORDS:
            self[word] = found
        return found


def score(text: str | None, lexicon: Lexicon) -> float:
    """0 to 1: the weight of the heaviest clause, or of all clauses with unaimed insults together; 0 if none matches."""
    lowered = (text or "").lower()
    if not any(lexicon[w][0] in (INSULT, THREAT) for w in set(WORD.findall(lowered))):
        return 0.0
    # A quotation is a clause of its own that somebody said.
    lowered = QUOTED.sub(lambda m: f"\nsaid {CLAUSE.sub(' ', m[0])}\n", NOT.sub(" not", lowered))
    heaviest, clauses, insulting, insults = 0.0, 0, 0, {}
    for clause in CLAUSE.split(lowered):
        words = WORD.findall(clause)
        classes = [lexicon[w] for w in words]
        states = TOLD if any(kind == REPORT for kind, _ in classes) else START
        unaimed = set()
        for place, (word, (kind, clear)) in enumerate(zip(words, classes)):
            states, weight, at_nobody = GRAMMAR[states, kind]
            heaviest = max(heaviest, weight)
            if at_nobody:
                insults[word] = clear
                unaimed.add(place // CLAUSE_WORDS)
        clauses += -(-len(words) // CLAUSE_WORDS)
        insulting += len(unaimed)
    together = min(1.0, insulting / (ABUSIVE_SHARE * clauses), sum(insults.values()) / ABUSIVE_INSULTS)
    return max(heaviest, ABUSIVE * together)


def _stems(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            words = WORD.findall((text or "").lower())
            shingles = {" ".join(x) for x in zip(words, words[1:], words[2:])} or {" ".join(words)}
            rows.append((min(xxhash.xxh64_intdigest(s) >> 1 for s in shingles),
                         sorted({w[:n] for w in set(words) - KNOWN.keys() for n in STEM_CHARS if len(w) >= n})))
        yield pd.DataFrame(rows, columns=["signature", "stems"])


def learn_stems(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                toxic: str = "toxic", rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Stems of insults the grammar doesn't know, with how clear they are: toxic share less clean share of their texts.

    Uses at most ``rows`` labelled rows.  Near copies, which share their smallest
    shingle hash, count once.  A stem must be toxic in 4 of 5 texts and far too
    often to be chance, given how many stems are tried; of stems that extend each
    other the shortest is kept.
    """
    prepare(docs.sparkSession)
    sample = bounded_sample(labels.where(F.col(toxic).isNotNull()).select(key, toxic), key, rows)
    features = F.pandas_udf(_stems, "struct<signature:long,stems:array<string>>")
    seen = (docs.select(key, text).join(F.broadcast(sample), key)
            .select(F.col(key).alias("id"), F.col(toxic).cast("int").alias("toxic"), features(F.col(text)).alias("f"))
            .groupBy("f.signature").agg(F.min_by(F.struct("toxic", "f.stems"), "id").alias("one"))
            .select("one.toxic", "one.stems"))
    counted = (seen.select("toxic", F.explode(F.concat(F.array(F.lit("")), "stems")).alias("stem")).groupBy("stem")
               .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).persist())
    try:
        tried = counted.count()
        whole = counted.where("stem = ''").first()
        if not whole or not 0 < whole["bad"] < whole["n"]:
            return {}
        likely = (counted.where((F.col("stem") != "") & (F.col("bad") >= 0.8 * F.col("n")))
                  .orderBy(F.desc("bad"), "stem").limit(MOST_STEMS).collect())
    finally:
        counted.unpersist()
    share, needed = whole["bad"] / whole["n"], math.log(tried) + 5
    kept: dict[str, float] = {}
    for stem, bad, n in sorted(likely, key=lambda r: (len(r["stem"]), r["stem"])):
        p = bad / n
        surprise = n * (p * math.log(p / share) + ((1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0))
        if surprise >= needed and not any(stem[:k] in kept for k in STEM_CHARS):
            kept[stem] = max(0.0, 2 * (bad + 0.5) / (n + 0.55) - 1)
    return kept


def toxicity(text: Column, stems: dict[str, float]) -> Column:
    """The toxicity score of a text column; 0 for null and empty texts."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(stems)
        for texts in batches:
            yield pd.Series([score(t, lexicon) for t in texts], dtype="float64")

    return scores(text)
