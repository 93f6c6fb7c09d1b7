"""Training dialogues from every participant's point of view.

A conversation of several speakers is rendered once per speaker: with that speaker
as the assistant, all others as named users, and a mask over what the assistant says.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstream.llm.common import stored
from regstream.operators.ordering import positions

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def render(turns: list[dict], assistant: str, system: str) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue and the spans (code points, end exclusive) that the assistant is trained on.

    A span covers an answer and the mark that ends it.  Marks inside a text are broken
    up, so that nobody can speak for another.
    """
    parts, spans, at = [], [], 0
    for turn in turns:
        speaker, text = turn["speaker"], (turn["text"] or "").replace("<|", "< |")
        name = (speaker or "unknown").replace("<|", "< |").replace("\n", " ")
        role = "assistant" if speaker == assistant else system if speaker == system else f"user name={name}"
        head, body = f"{OPEN}{role}\n", f"{text}{CLOSE}"
        if speaker == assistant:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), spans


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", system: str = "system",
                        part_turns: int = 1000) -> DataFrame:
    """Render each conversation for each of its speakers.

    Returns the conversation, ``assistant`` (the speaker taken), ``part``, ``turns``,
    ``text`` and ``mask`` (spans of ``text`` to train on).  Long conversations are cut
    into parts of ``part_turns`` turns, so that no row holds a conversation without
    end; a part in which the speaker is silent has an empty mask.

    The system's turns are kept as such and it is no participant; turns without a
    speaker are shown as those of an unknown user.  Repeated turns count once; turns
    with the same number follow by speaker and text; turns without a number come first.
    A null text is an empty one.
    """
    rows = stored(turns.select(turns[conversation_col].alias("conv"), turns[turn_col].cast("long").alias("turn"),
                        turns[speaker_col].cast("string").alias("speaker"),
                        turns[text_col].cast("string").alias("text")).distinct(), "turns")
    order = ["turn", "speaker", "text"]
    # Only long conversations need numbering, and there is at most one for every part_turns turns.
    long = rows.groupBy("conv").count().where(F.col("count") > part_turns).select(F.col("conv").alias("of"),
                                                                                 F.lit(True).alias("long"))
    marked = rows.join(F.broadcast(long), F.col("conv").eqNullSafe(F.col("of")), "left")
    # As a struct, a null conversation is a group like any other.
    ranked = positions(marked.where("long").select(F.struct("conv").alias("group"), *order), order, ["group"],
                       name="rank", start=0)
    cut = ranked.select("group.conv", F.floor(F.col("rank") / part_turns).alias("part"), *order)
    whole = marked.where("long IS NULL").select("conv", F.lit(0).cast("long").alias("part"), *order)
    parts = (whole.unionByName(cut).groupBy("conv", "part")
             .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("said")))
    speakers = (rows.where(F.col("speaker").isNotNull() & (F.col("speaker") != system))
                .select(F.col("conv").alias("of"), "speaker").distinct())
    views = parts.join(speakers, F.col("conv").eqNullSafe(F.col("of"))).select("conv", "speaker", "part", "said")
    kind = views.schema["conv"].dataType.simpleString()

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [render(s, who, system) for s, who in zip(batch["said"], batch["speaker"])]
            yield pd.DataFrame({
                "conv": batch["conv"], "assistant": batch["speaker"], "part": batch["part"],
                "turns": [len(s) for s in batch["said"]], "text": [t for t, _ in texts],
                "mask": [[{"start": a, "end": b} for a, b in spans] for _, spans in texts]})

    return views.mapInPandas(rendered, f"conv {kind}, assistant string, part long, turns long, text string, "
                                       "mask array<struct<start:long,end:long>>") \
                .withColumnRenamed("conv", conversation_col)
