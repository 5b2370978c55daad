-- The variants after the latest day's plan.
-- uses: latest_plan AS pending_updates, order_updates AS work, net_changes
FROM latest_days JOIN net_changes USING (store)
