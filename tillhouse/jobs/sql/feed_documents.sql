select payload_id, fetched_at, try_cast(payload as json) as doc from product_feed
