"""Fetch playlists from recorded API responses, as of any point in time.

A recording keeps every response with its URL and time. A request made at some time gets
the latest response recorded for its URL until then, so a past fetch can be repeated, or
a new pipeline tried, without the API.

Each page names the next one, and pages of different playlists may lead to the same page.
All walks are followed at once by doubling: knowing the page 1, 2, 4, ... steps after
every page, each pass doubles the known part of all walks. A playlist of a thousand pages
takes ten passes, and only links travel; the bodies are joined at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegrid.sources.landed import whole_json

FIRST_PAGE = "https://api.example/v1/playlists/{}/tracks?offset=0&limit=100"


def read_answers(responses: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """``(url, recorded_at, response_id, next_url, problem)`` of all responses that requests at ``times`` can get.

    ``problem`` says why an answer can't be used: it has another status than 200, or its
    body is not one whole JSON object with an ``items`` array and a ``next`` field.
    """
    # Between two times only the latest response of a URL counts, so no other one is parsed.
    period = sum((F.col("recorded_at") > F.lit(time)).cast("int") for time in times)
    latest = responses.where(F.col("recorded_at") <= F.lit(max(times))).groupBy(
        F.col("request_url").alias("url"), period.alias("period")).agg(F.max_by(
            F.struct("recorded_at", "response_id", "status", "body"), F.struct("recorded_at", "response_id")).alias("r"))
    # What is used more than once is a column of its own: Spark would parse the body again for each use.
    parsed = latest.select("url", "r.*").withColumn("body", whole_json(F.col("body"))).withColumn(
        "link", F.try_variant_get("body", "$.next", "variant")).withColumn(
        "text", F.try_variant_get("link", "$", "string"))
    problem = (F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status")))
               .when(F.col("body").isNull(), "the body is not one whole JSON value")
               .when(F.try_variant_get("body", "$.items", "array<variant>").isNull(), "the body has no items array")
               .when(F.col("link").isNull(), "the body has no next field")
               .when(~F.is_variant_null("link") & F.col("text").isNull(), "the link to the next page is not text"))
    return parsed.select("url", "recorded_at", "response_id", F.when(F.col("text") != "", F.col("text")).alias("next_url"),
                         problem.alias("problem"))


def answers_at(answers: DataFrame, at: dt.datetime) -> DataFrame:
    """``(url, response_id, next_url, problem)``: what each URL answers to a request at ``at``.

    ``answers`` comes from :func:`read_answers` with ``at`` among its times.
    """
    return answers.where(F.col("recorded_at") <= F.lit(at)).groupBy("url").agg(F.max_by(
        F.struct("response_id", "next_url", "problem"), F.struct("recorded_at", "response_id")).alias("r")).select("url", "r.*")


def walk_at(playlist_ids: DataFrame, answers: DataFrame, at: dt.datetime,
            first_page: str = FIRST_PAGE) -> tuple[DataFrame, DataFrame]:
    """Walk every playlist's pages with all requests made at ``at``, one of the times of ``answers``.

    Returns the pages ``(playlist_id, page_no, url, response_id)`` of the playlists without
    an error, and ``(playlist_id, error_message)`` of the others: the first error met.
    """
    answers = answers_at(answers, at).checkpoint()
    before, after = first_page.split("{}")
    walks = playlist_ids.select("playlist_id", F.lit(0).alias("page_no"),
                                F.concat(F.lit(before), "playlist_id", F.lit(after)).alias("url")).checkpoint()
    jumps = answers.where("problem IS NULL AND next_url IS NOT NULL").select("url", F.col("next_url").alias("to"))
    circles, step = None, 1
    while True:
        further = walks.join(jumps, "url").select(
            "playlist_id", (F.col("page_no") + step).alias("page_no"), F.col("to").alias("url")).checkpoint()
        if further.isEmpty():
            break
        walks = walks.unionByName(further)
        # A page met twice leads round in circles: the walk ends there.
        met = walks.groupBy("playlist_id", "url").agg(F.count(F.lit(1)).alias("times"), F.max("page_no").alias("again"))
        found = met.where("times > 1").groupBy("playlist_id").agg(F.min_by("url", "again").alias("url")).checkpoint()
        circles = found if circles is None else circles.unionByName(found)
        walks = walks.join(found, "playlist_id", "left_anti").checkpoint()
        jumps = jumps.join(jumps.select(F.col("url").alias("to"), F.col("to").alias("then")), "to").select(
            "url", F.col("then").alias("to")).checkpoint()
        step *= 2
    seen = walks.join(answers, "url", "left").withColumn("problem", F.when(
        F.col("response_id").isNull(), "not found").otherwise(F.col("problem"))).checkpoint()
    failed = seen.where("problem IS NOT NULL").groupBy("playlist_id").agg(
        F.min_by(F.concat_ws(": ", "url", "problem"), "page_no").alias("error_message"))
    if circles is not None:
        failed = failed.unionByName(circles.select("playlist_id", F.concat(
            F.lit("the pages lead back to "), "url").alias("error_message")))
    pages = seen.join(failed, "playlist_id", "left_anti").select("playlist_id", "page_no", "url", "response_id")
    return pages, failed


def fetch_recorded(playlist_ids: DataFrame, responses: DataFrame, at: dt.datetime,
                   retry_after: dt.timedelta = dt.timedelta(minutes=5)) -> tuple[DataFrame, DataFrame]:
    """Fetch all playlists at ``at``; those that fail once more from the start, ``retry_after`` later.

    Returns ``(playlist_id, page_no, request_url, body)`` with the bodies exactly as received,
    and the outcomes ``(playlist_id, attempts, error_message)``; a playlist with an error
    has no pages.
    """
    ids = playlist_ids.select("playlist_id").where("playlist_id IS NOT NULL").distinct().checkpoint()
    again = at + retry_after
    answers = read_answers(responses, [at, again]).checkpoint()
    first, failed = walk_at(ids, answers, at)
    failed = failed.checkpoint()
    second, given_up = walk_at(failed, answers, again)
    bodies = responses.select("response_id", "body")
    pages = first.unionByName(second).join(bodies, "response_id").select(
        "playlist_id", "page_no", F.col("url").alias("request_url"), "body")
    outcomes = ids.join(failed.select("playlist_id", F.lit(2).alias("attempts")), "playlist_id", "left").join(
        given_up, "playlist_id", "left").select("playlist_id", F.coalesce("attempts", F.lit(1)).alias("attempts"),
                                                "error_message")
    return pages, outcomes
