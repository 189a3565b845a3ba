"""Edge-case rows for the source tables. All data, including malformed strings, is synthetic."""

from datetime import date, datetime
from math import inf, nan

FIRST_ID = 900_000_000
NOON = datetime(2024, 3, 1, 12)
END_OF_DAY_TIMESTAMP = datetime(2024, 6, 30, 23, 59, 59)

NUTRITION_TEXTS = [
    None,
    "",
    "[]",
    "[300, 1, 2, 3, 4, 5, 6]",
    "[600.0]",
    "[1200, -5, -5, -5, -5, -5, -5, 99, 99]",
    "[[1e3,+.5, 5., -inf ,Infinity,\tNaN, 1e999]]",
    "250, 1, 1",
    " [1, 2, 3]",
    "[1, 2, 3, 4, 5, 6, 7, n/a]",
    "[7d, 1]",
    "[0x10]",
    "[1,, 2]",
    "[1 2]",
]

LIST_TEXTS = [
    None,
    "[]",
    " [\n] ",
    "['']",
    "['Salt', ' salt ', 'SALT', \"baker's yeast\", 'it\\'s', 'a\\\\']",
    "['one, two', '[x]' ,\n'ÉCLAIR', '味噌', '🍲', 'line\nbreak']",
    "['salt',]",
    "['salt' 'pepper']",
    "['salt', 'cut of",
    "['salt'] and more",
    "['salt']]",
    "'salt']",
    ", 'salt']",
    "]",
    "just prose",
    repr([f"spice {i}" for i in range(3000)]),
    "['flour', 'eggs', 'milk']",
]

MINUTES = [None, -10, -1, 0, 15, 16, 30, 31, 2**31 - 1]
NAMES = [None, "", ' padded, "quoted" ', "two\r\nlines", "back\\slash"]

RECIPES = [
    {
        "id": FIRST_ID + i,
        "name": NAMES[i % len(NAMES)],
        "minutes": MINUTES[i % len(MINUTES)],
        "submitted": [date(2023, 12, 31), date(2024, 1, 1), date(2024, 7, 1)][i % 3],
        "tags": ["['Vegan ', 'vegetarian']", None, "['vegan'"][i % 3],
        "nutrition": NUTRITION_TEXTS[i % len(NUTRITION_TEXTS)],
        "ingredients": LIST_TEXTS[i % len(LIST_TEXTS)],
        "steps": LIST_TEXTS[3 * i % len(LIST_TEXTS)],
    }
    for i in range(2 * len(LIST_TEXTS))
]

REVIEWS = [
    {
        "recipe_id": FIRST_ID + recipe_offset,
        "user_id": user_id,
        "rating": rating,
        "review": "",
        "reviewed_at": END_OF_DAY_TIMESTAMP,
        "received_at": received_at,
    }
    for recipe_offset, user_id, rating, received_at in [
        (0, None, nan, END_OF_DAY_TIMESTAMP),
        (0, None, nan, END_OF_DAY_TIMESTAMP),
        (1, None, 5.0, END_OF_DAY_TIMESTAMP),
        (1, 7, None, datetime(2024, 7, 1)),
        (1, 7, 0.0, datetime(2024, 7, 1)),
        (2, 8, 4.0, END_OF_DAY_TIMESTAMP),
        (2, 9, inf, END_OF_DAY_TIMESTAMP),
        (999, 8, -0.0, END_OF_DAY_TIMESTAMP),
    ]
]

FOOD_NUTRIENTS = [
    {
        "id": FIRST_ID + i,
        "fdc_id": FIRST_ID,
        "nutrient_id": FIRST_ID + offset,
        "amount": amount,
    }
    for i, (offset, amount) in enumerate(
        [(0, 0.1)] * 7
        + [(0, inf), (0, -inf), (1, nan), (1, None), (2, -0.0), (9, 1.0), (9, inf)]
    )
]

ORDER_LINE = {"order_id": FIRST_ID, "product_id": FIRST_ID, "add_to_cart_order": 1}

PROFILES = [
    {
        "save_id": FIRST_ID + i,
        "user_id": FIRST_ID + user_offset,
        "saved_at": saved_at,
        **fields,
    }
    for i, (user_offset, saved_at, fields) in enumerate(
        [
            (0, NOON, {"max_budget": 9.0}),
            (0, NOON, {"max_budget": nan, "min_nutrition": nan}),
            (0, datetime(2022, 1, 1), {"max_budget": 2.0, "min_nutrition": 0.0}),
            (
                1,
                NOON,
                {"max_budget": inf, "min_nutrition": -inf, "max_prep_time": 2**31 - 1},
            ),
            (2, NOON, {"max_budget": -inf, "min_nutrition": inf, "max_prep_time": -99}),
            (
                3,
                NOON,
                {
                    "max_budget": -0.0,
                    "dietary_restrictions": [" VEGAN", None, "", "vegan"],
                },
            ),
            (4, NOON, {"dietary_restrictions": ["moon dust"]}),
            (
                5,
                NOON,
                {
                    "avoid_ingredients": ["Salt", None],
                    "preferred_ingredients": ["EGGS"] * 2,
                },
            ),
        ]
    )
]

REQUESTS = [
    {
        "request_id": FIRST_ID + i,
        "user_id": None if user_offset is None else FIRST_ID + user_offset,
        "requested_at": [NOON, datetime(2023, 1, 1)][i % 2],
        "plan_days": days,
        "base_ingredients": [[" FLOUR ", "flour", None, "", "eggs"], None, []][i % 3],
    }
    for i, (user_offset, days) in enumerate(
        [
            (0, None),
            (0, 1),
            (0, 0),
            (0, -3),
            (1, 2**31 - 1),
            (1, 40),
            (2, 2),
            (3, 3),
            (4, 3),
        ]
        + [(5, 90), (99, 7), (None, 7)]
    )
]

PREDICTIONS = [
    {
        "sample_id": FIRST_ID + i,
        "model": model,
        "fold": fold,
        "label": label,
        "probability": probability,
        "scored_at": END_OF_DAY_TIMESTAMP,
    }
    for i, (model, fold, label, probability) in enumerate(
        [
            ("All Positive Tree", None, 1, 1.0),
            ("All Positive Tree", None, 1, 0.5),
            ("All Positive Tree", 0, 0, 0.0),
            ("Perfect Neighbors", None, 1, 0.75),
            ("Perfect Neighbors", None, 0, 0.5),
            ("Perfect cnn", None, 1, 0.6),
            ("Only Failures", None, 1, nan),
            ("Only Failures", None, 2, 0.3),
            ("MLP", 3, None, 0.5),
            ("MLP", 3, 1, 0.9),
            ("Photo CNN", None, 1, 0.9),
        ]
    )
]

PHOTO_PATHS = [
    "loose.png",
    "soup/a b/x.JPEG",
    "soup/a/z.tiff",
    "soup/a/b/c.png",
    "soup/zz.png",
    "soup/notes.png.txt",
    "Ümlaut/only.bmp",
]

EDGE_CASE_ROWS = {
    "raw_recipes": RECIPES,
    "raw_interactions": REVIEWS,
    "food": [{"fdc_id": FIRST_ID, "description": ""}, {"fdc_id": FIRST_ID + 1}],
    "food_nutrient": FOOD_NUTRIENTS,
    "nutrient": [
        {"id": FIRST_ID + i, "name": name, "unit_name": "G"}
        for i, name in enumerate(["Protein", "Energy", "protein", "Never measured"])
    ],
    "products": [{"product_id": FIRST_ID, "department": "Bakery "}],
    "order_products": [ORDER_LINE] * 1200,
    "market_products": [
        {"product_id": FIRST_ID + i, "product_name": name}
        for i, name in enumerate(["FLOUR-eggs", "Yeast, baker's", "味噌", "", None])
    ],
    "market_order_products": [
        {**ORDER_LINE, "product_id": FIRST_ID + i % 6} for i in range(1200)
    ],
    "user_profiles": PROFILES * 2,
    "plan_requests": REQUESTS * 2,
    "model_predictions": PREDICTIONS * 2,
    "food_images": [{"file_path": path, "content": b""} for path in PHOTO_PATHS],
    "recipe_photos": [{"photo_id": FIRST_ID, "content": b"\xff\xd8\xff"}],
}
