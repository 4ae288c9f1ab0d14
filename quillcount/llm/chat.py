"""Format conversations for training: token-budgeted windows with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.bpe import Encoder, Vocabulary, load_vocabulary

START, END = "<|im_start|>", "<|im_end|>"
#: A control string begins with "<|". Inside texts a backslash comes between the two, one more than there is already.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
#: Tokens that a turn's marks take beside its text, about.
MARKS = 8

WINDOW_SCHEMA = (
    "conv_id long, window int, text string, tokens int, turns int, repeated int, "
    "loss array<struct<start:int,length:int>>"
)


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stays on one line: backslashes and line ends are written as two characters."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def spans(sizes: list[int], budget: int, system: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Cut turns into windows: ``(first repeated, first new, end)`` for each.

    ``sizes`` are the turns' tokens and ``system`` is 1 if turn 0 goes into
    every window. A window takes as many new turns as the budget holds beside
    the system turn and up to ``history`` tokens of the turns just before.
    Turns stay whole; one that is larger than the budget has a window of its own.
    """
    upto = [0, *accumulate(sizes)]
    kept = upto[system]
    new, n = system, len(sizes)
    if n == system:
        yield 0, 0, n
        return
    while new < n:
        back = new
        while back > system and upto[new] - upto[back - 1] <= history and kept + upto[new + 1] - upto[back - 1] <= budget:
            back -= 1
        end = new + 1
        while end < n and kept + upto[end + 1] - upto[back] <= budget:
            end += 1
        yield back, new, end
        new = end


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, budget: int = 2048, history: int = 256, target_role: str = "assistant"
) -> DataFrame:
    """Training windows of ``turns(conv_id, turn, role, text)``, one row each.

    Each turn reads ``<|im_start|>role``, a line end, its text, ``<|im_end|>``
    and a line end. A leading system turn opens every window of its
    conversation, and a few earlier turns are repeated for context; ``repeated``
    counts both. ``loss`` has the places in ``text`` that are learnt from: the
    texts of new ``target_role`` turns, so each is learnt once. Control strings
    inside texts and roles are escaped, and :func:`read_windows` restores them.

    Turns are in order of ``turn``, then role and text; repeated rows are
    repeated turns. Null texts and roles are empty; rows without ``conv_id``
    form one conversation. Other columns are ignored. No rows give no windows.
    """
    held = turns.sparkSession.sparkContext.broadcast(vocabulary)
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    talks = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns")
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        for batch in batches:
            rows, talks = [], batch.column(1).to_pylist()
            tokens = iter(encoder.encode([t["text"] for said in talks for t in said]))
            for at, said in enumerate(talks):
                sizes = [len(next(tokens)) // 4 + MARKS for _ in said]
                system = int(said[0]["role"] == "system")
                for number, (back, new, end) in enumerate(spans(sizes, budget, system, history)):
                    shown = [*range(system if new else 0), *range(back, end)]
                    parts, loss, place = [], [], 0
                    for k in shown:
                        head, body = f"{START}{escape_role(said[k]['role'])}\n", escape(said[k]["text"])
                        if k >= new and said[k]["role"] == target_role:
                            loss.append({"start": place + len(head), "length": len(body)})
                        parts.append(f"{head}{body}{END}\n")
                        place += len(parts[-1])
                    # The first window has the system turn as a new one.
                    repeated = len([k for k in shown if k < new]) - (system if number == 0 and new else 0)
                    rows.append((batch.column(0)[at].as_py(), number, "".join(parts), sum(sizes[k] for k in shown), len(shown), repeated, loss))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, TYPES, strict=True)], list(NAMES))

    return talks.mapInArrow(windows, WINDOW_SCHEMA)


NAMES = ("conv_id", "window", "text", "tokens", "turns", "repeated", "loss")
TYPES = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say: their new turns and the texts under the loss mask, unescaped."""

    @F.arrow_udf("struct<said:array<struct<role:string,text:string>>,learnt:array<string>>")
    def read(text: pa.Array, repeated: pa.Array, loss: pa.Array) -> pa.Array:
        out = []
        for body, skip, places in zip(text.to_pylist(), repeated.to_pylist(), loss.to_pylist(), strict=True):
            said = [{"role": unescape_role(m[1]), "text": unescape(m[2])} for m in TURN.finditer(body)][skip:]
            learnt = [unescape(body[p["start"] : p["start"] + p["length"]]) for p in places]
            out.append({"said": said, "learnt": learnt})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(out, pa.struct([("said", pa.list_(turn)), ("learnt", pa.list_(pa.string()))]))

    return windows.withColumn("_read", read("text", "repeated", "loss")).select("*", "_read.said", "_read.learnt").drop("_read")


def conversation_digests(turns: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Per conversation, read back from its windows: turns, learnt text and formatted size."""
    read = read_windows(format_conversations(turns, vocabulary or load_vocabulary()))
    whole = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window", "said", "learnt"))).alias("parts"), F.sum(F.length("text")).alias("formatted_chars")
    )
    said, learnt = F.flatten("parts.said"), F.array_join(F.flatten("parts.learnt"), "")
    lines = F.array_join(F.transform(said, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size(said).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )
