select customer_id, max(updated_at) as most_recent, timestamptz '2024-10-03 00:00:00+00' as threshold
from raw_orders group by 1 having coalesce(most_recent < threshold, true)
