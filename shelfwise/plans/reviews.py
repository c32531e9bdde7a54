"""Plan review and source audit jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import listings
from shelfwise.operators import plan as pl
from shelfwise.operators import review as rv
from shelfwise.operators import signals as sg
from shelfwise.plans.planning import DEFAULT, tables


def _frame(spark: SparkSession, location: str):
    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines)
    return t, as_of, pl.replenishment_frame(t, DEFAULT, as_of)


def review_flags(spark: SparkSession, location: str) -> DataFrame:
    return rv.review_flags(_frame(spark, location)[2])


def moq_amplification(spark: SparkSession, location: str) -> DataFrame:
    return rv.moq_amplification(_frame(spark, location)[2])


def capacity_check(spark: SparkSession, location: str) -> DataFrame:
    return rv.capacity_check(_frame(spark, location)[2])


def business_action(spark: SparkSession, location: str) -> DataFrame:
    return rv.business_action(_frame(spark, location)[2])


def one_off_demand(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return rv.one_off_demand(t.order_lines, sg.resolve_as_of(t.order_lines), DEFAULT.lookback_days)


def priority_adjustment(spark: SparkSession, location: str) -> DataFrame:
    t, as_of, frame = _frame(spark, location)
    one_off = rv.one_off_demand(t.order_lines, as_of, DEFAULT.lookback_days)
    delays = rv.recent_delay(t.inbound_shipments, as_of)
    return rv.priority_adjustment(frame, one_off, delays, DEFAULT.lookback_days)


def data_freshness(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return rv.data_freshness(t, sg.resolve_as_of(t.order_lines))


def promotion_check(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    as_of = sg.resolve_as_of(t.order_lines)
    return rv.promotion_check(t.promotion_plans, sg.sales_window(t.order_lines, as_of), DEFAULT.lookback_days)


def master_duplicates(spark: SparkSession, location: str) -> DataFrame:
    return rv.master_duplicates(tables(spark, location).sku_master)


def join_key_audit(spark: SparkSession, location: str) -> DataFrame:
    return rv.join_key_audit(tables(spark, location))


def listing_match(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return rv.listing_match(t.marketplace_listings, t.sku_master)


def listing_suggestions(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return listings.listing_suggestions(t.marketplace_listings, t.sku_master)
