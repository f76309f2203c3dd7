"""Chat transcripts as training examples, once from the view of every participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = 64  # numbered turns in one example; longer dialogues give several


def unmarked(text: str | None) -> str:
    """What a participant wrote, without anything that could pass for a mark of the transcript."""
    return (text or "").replace("<|", "< |")


def render(turns: list[dict], speaker: str) -> dict:
    """The dialogue with one speaker as assistant, and the spans of what that speaker says."""
    text, spans = [], []
    at = 0
    for turn in turns:
        said = unmarked(turn["text"])
        if turn["role"] == speaker:
            head = "<|assistant|>\n"
            spans.append({"start": at + len(head), "end": at + len(head) + len(said)})
        else:
            head = "<|system|>\n" if turn["role"] == "system" else f"<|user name={unmarked(turn['role']) or 'unknown'}|>\n"
        text.append(f"{head}{said}\n<|end|>\n")
        at += len(text[-1])
    return {"text": "".join(text), "spans": spans}


def rotate_perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Render each dialogue once for each participant, who becomes the assistant there.

    The others are users with their names; system messages stay what they are and nobody's view.
    Returns the id, ``part`` (of a long dialogue), ``speaker``, ``text``, ``spans`` (code points of the text to
    learn from, end exclusive) and ``turns`` (of the part). Every participant of the dialogue has a view of every
    part, and each part opens with the different system messages of those before it. Exact
    repeats of a turn count once; ``<|`` in texts and names becomes ``< |``, so that nobody can forge a turn; different turns of one number are ordered by role and text. A turn
    without dialogue or number stands alone, as its place is unknown. Null texts are empty, and a turn
    without a role has an unknown user, who gets no view.
    """
    @F.pandas_udf("struct<text:string,spans:array<struct<start:int,end:int>>>")
    def view(turns, speaker):
        import pandas as pd

        return pd.DataFrame([render(t, s) for t, s in zip(turns, speaker)], columns=["text", "spans"])

    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text")).distinct()
    placed = F.col("id").isNotNull() & F.col("turn").isNotNull()
    part, system = F.floor(F.col("turn") / TURNS).alias("part"), F.col("role") == "system"
    speaks = F.when(~system, F.col("role"))
    # each participant and each different system message once, before they are gathered by dialogue
    known = (rows.where(placed & F.col("role").isNotNull()).groupBy("id", "role", F.when(system, F.col("text")).alias("text"))
             .agg(F.min("turn").alias("turn")).groupBy("id").agg(
        F.array_sort(F.collect_set(speaks)).alias("speakers"),
        F.sort_array(F.collect_list(F.when(system, F.struct("turn", "role", "text")))).alias("system")))
    said = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    parts = (rows.where(placed).groupBy("id", part).agg(said.alias("said")).join(known, "id").select(
        "id", "part", "speakers", F.size("said").alias("count"),
        F.concat(F.filter("system", lambda x: x.turn < F.col("part") * TURNS), "said").alias("turns")))
    alone = rows.where(~placed & speaks.isNotNull()).select(
        "id", part, F.array("role").alias("speakers"), F.lit(1).alias("count"), F.array(F.struct("turn", "role", "text")).alias("turns"))
    return (parts.unionByName(alone).withColumn("speaker", F.explode("speakers")).withColumn("view", view("turns", "speaker"))
            .select(F.col("id").alias(id_col), F.coalesce("part", F.lit(0)).alias("part"), "speaker", "view.text", "view.spans",
                    F.col("count").alias("turns")))
