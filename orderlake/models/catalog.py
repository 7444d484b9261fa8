"""Registry of models by name. Each takes the star schema, a cutoff date and an output folder."""

from __future__ import annotations

from orderlake.models.delivery_time import delivery_time
from orderlake.models.forecast import revenue_forecast
from orderlake.models.recommendations import recommend
from orderlake.models.repeat_purchase import repeat_purchase
from orderlake.models.returns import return_risk
from orderlake.models.segments import customer_clusters

MODELS = {
    "return-risk": return_risk,
    "delivery-time": delivery_time,
    "repeat-purchase": repeat_purchase,
    "revenue-forecast": revenue_forecast,
    "recommendations": recommend,
    "customer-clusters": customer_clusters,
}
