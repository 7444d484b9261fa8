"""Auxiliary streaming job registry. Factories take a session, output folder and star schema."""

from __future__ import annotations

from orderlake.streaming.deliveries import DeliveryState, ShippingAlerts
from orderlake.streaming.feeds import Archive, DedupeOrders, FeedMonitor
from orderlake.streaming.sales import LiveDailySales, SalesVelocity
from orderlake.streaming.sessions import CustomerSessions

MESSAGE_JOBS = {
    Archive.name: lambda spark, folder, star: Archive(spark, folder),
    DedupeOrders.name: lambda spark, folder, star: DedupeOrders(
        spark, folder, star.orders
    ),
    FeedMonitor.name: lambda spark, folder, star: FeedMonitor(spark, folder),
    DeliveryState.name: lambda spark, folder, star: DeliveryState(spark, folder),
    ShippingAlerts.name: lambda spark, folder, star: ShippingAlerts(spark, folder),
    CustomerSessions.name: lambda spark, folder, star: CustomerSessions(spark, folder),
}

ORDER_JOBS = {LiveDailySales.name: LiveDailySales, SalesVelocity.name: SalesVelocity}
