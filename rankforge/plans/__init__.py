"""Plans: the exact rank-selection engine, frozen value buckets and durable writes."""
