"""Definitions of a shop's five data marts and five analytics views, shared by jobs and published views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.layers import analytics, marts
from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize


class Views:
    """Builds views using the shop's options. Reused intermediate results are materialized unless ``lazily`` is set."""

    def __init__(self, shop: Shop, lazily: bool = False) -> None:
        self._shop = shop
        self._options = shop.options
        self._lazily = lazily

    def by_name(self, as_of: date) -> dict[tuple[str, str], DataFrame]:
        """Return all ten views keyed by layer and name, with churn evaluated on the ``as_of`` date."""
        profiles_df, segments_df, churn_df = self._customer_views(as_of)
        return {
            ("datamart", "customer_mart"): self.customer_mart(),
            ("datamart", "order_mart"): self.order_mart(),
            ("datamart", "product_mart"): self.product_mart(),
            ("datamart", "customer_activity_mart"): self.customer_activity_mart(),
            ("datamart", "anomaly_mart"): marts.anomaly_mart(self._shop.findings()),
            ("analytics", "customer_360"): profiles_df,
            ("analytics", "customer_segmentation"): segments_df,
            ("analytics", "sales_insights"): self.sales_insights(),
            ("analytics", "churn_customers"): churn_df,
            ("analytics", "recommendations"): self.recommendations(),
        }

    def customer_mart(self) -> DataFrame:
        return self._shop.customer_mart

    def order_mart(self) -> DataFrame:
        return self._shop.order_mart

    def product_mart(self) -> DataFrame:
        return marts.product_mart(self._shop.dim_products, self._daily_sales())

    def customer_activity_mart(self) -> DataFrame:
        # Only an append-only fact table has rows that reference expired customer versions.
        shop = self._shop
        return marts.customer_activity_mart(
            shop.dim_customers, shop.weighted_orders, self._options.append_fact
        )

    def customer_360(self) -> DataFrame:
        return self._filled(self._profiles())

    def customer_segmentation(self) -> DataFrame:
        # Segmentation only needs the anomalies when they affect customer spend.
        totals_df = (
            self._profiles()
            if self._options.anomalies_by_business_key
            else self._shop.customer_totals
        )
        return analytics.customer_segmentation(self._filled(totals_df))

    def sales_insights(self) -> DataFrame:
        return analytics.sales_insights(self._shop.dim_products, self._daily_sales())

    def churn_customers(self, as_of: date) -> DataFrame:
        return analytics.churn_customers(self._shop.customer_totals, as_of)

    def recommendations(self) -> DataFrame:
        shop = self._shop
        unsold_first = self._options.unsold_rank_first
        sales_df = shop.reusable(
            shop.fact.select("customer_id", "product_id", "quantity").filter(
                "product_id IS NOT NULL"
            )
        )
        best_sellers_df = analytics.best_sellers(
            shop.dim_products,
            sales_df,
            unsold_rank_first=unsold_first,
            lazily=self._lazily,
        )
        return analytics.recommendations(
            shop.customer_mart, best_sellers_df, sales_df, self._lazily
        )

    def _customer_views(self, as_of: date) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build the profile, segment and churn views. Unless lazy, they share one materialized fact aggregation."""
        if self._lazily:
            return (
                self.customer_360(),
                self.customer_segmentation(),
                self.churn_customers(as_of),
            )
        totals_df = materialize(self._profiles())
        profiles_df = (
            analytics.impute_missing_spend(totals_df)
            if self._options.fill_missing_spend
            else totals_df
        )
        return (
            profiles_df,
            analytics.customer_segmentation(profiles_df),
            analytics.churn_customers(totals_df, as_of),
        )

    def _daily_sales(self) -> DataFrame:
        return marts.daily_product_sales(
            self._shop.fact, self._options.count_orders_once
        )

    def _profiles(self) -> DataFrame:
        shop, options = self._shop, self._options
        fact_df = shop.reusable(shop.fact)
        sales_df = marts.weighted_orders(
            marts.order_mart(fact_df), options.count_orders_once
        )
        return analytics.customer_360(
            shop.customer_mart,
            sales_df,
            shop.findings(fact_df),
            options.anomalies_by_business_key,
        )

    def _filled(self, totals_df: DataFrame) -> DataFrame:
        if not self._options.fill_missing_spend:
            return totals_df
        return analytics.impute_missing_spend(
            totals_df if self._lazily else materialize(totals_df)
        )
