"""adtide: multi-tenant advertising performance analytics on Spark.

Landed ads-API responses become typed tables; entity snapshots are replaced per tenant,
daily performance facts are upserted with a lookback; KPIs, delivery reports, attribution
and audits are DataFrame functions that Catalyst plans and Spark runs at scale.
"""

__all__ = ["session"]
