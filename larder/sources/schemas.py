"""Explicit schemas for the source tables, which avoid an extra scan for schema inference."""

# Timestamps are UTC and stored without a zone, so the session's time zone never shifts a date.
SCHEMAS = {
    "raw_recipes": """
        id bigint, name string, minutes int, contributor_id bigint, submitted date,
        tags string, nutrition string, steps string, ingredients string""",
    "raw_interactions": """
        recipe_id bigint, user_id bigint, rating double, review string,
        reviewed_at timestamp_ntz, received_at timestamp_ntz""",
    "food": "fdc_id bigint, description string",
    "food_nutrient": "id bigint, fdc_id bigint, nutrient_id bigint, amount double",
    "nutrient": "id bigint, name string, unit_name string",
    "products": "product_id bigint, product_name string, department string",
    "order_products": "order_id bigint, product_id bigint, add_to_cart_order int, reordered int",
    "user_profiles": """
        save_id bigint, user_id bigint, saved_at timestamp_ntz,
        max_budget double, min_nutrition double, max_prep_time int,
        dietary_restrictions array<string>, preferred_ingredients array<string>,
        avoid_ingredients array<string>""",
    "plan_requests": """
        request_id bigint, user_id bigint, requested_at timestamp_ntz,
        plan_days int, base_ingredients array<string>""",
    "model_predictions": """
        sample_id bigint, model string, fold int, label int, probability double,
        scored_at timestamp_ntz""",
    "food_images": "file_path string, recipe_id bigint, content binary",
    "recipe_photos": "photo_id bigint, recipe_id bigint, file_name string, content binary",
}
# A second retailer, which sells cooking ingredients and has its own product and order IDs.
SCHEMAS |= {
    f"market_{table}": SCHEMAS[table] for table in ("products", "order_products")
}

# Alternative file names (lowercase) used by public exports of these tables.
TABLE_ALIASES = {"order_products": ("order_products__prior",)}
