"""Declared schemas of the input tables. Nothing is inferred, so opening a table costs no job."""

# The marketplace's operational tables. Order dates arrive as text and may be malformed.
MARKETPLACE_SCHEMAS = {
    "shop_orders": (
        "order_id bigint, customer_id bigint, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"
    ),
    "shop_customers": (
        "customer_id bigint, customer_unique_id bigint, customer_zip_code_prefix string, customer_city string, "
        "customer_state string"
    ),
    "order_items": (
        "order_id bigint, order_item_id int, product_id bigint, seller_id bigint, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "products": (
        "product_id bigint, product_category_name string, product_photos_qty int, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "category_names": "product_category_name string, product_category_name_english string",
    "sellers": "seller_id bigint, seller_zip_code_prefix string, seller_city string, seller_state string",
    "order_payments": (
        "order_id bigint, payment_sequential int, payment_type string, payment_installments int, payment_value double"
    ),
    "order_reviews": (
        "review_id bigint, order_id bigint, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
    ),
}

# What the risk service itself records: form submissions, predictions, tuning trials and saved models.
RISK_SERVICE_SCHEMAS = {
    "quote_requests": (
        "quote_id bigint, submitted_at timestamp_ntz, customer_state string, seller_state string, "
        "estimated_delivery_days int, total_items int, unique_sellers int, total_weight_g double, volume_cm3 double, "
        "max_dim_cm double, main_category string, main_payment_type string, max_installments int, "
        "payment_methods int, total_price double, total_freight double, total_payment double, "
        "purchase_weekday int, purchase_hour int, purchase_month int"
    ),
    "model_scores": "order_id bigint, model_name string, scored_at timestamp_ntz, score double",
    "trial_log": (
        "study_id bigint, model_family string, trial_number int, trial_state string, trial_value double, "
        "datetime_start timestamp_ntz, duration string, params_c double, params_solver string, "
        "params_penalty_saga string, params_penalty_ll string, params_n_estimators int, params_num_leaves int, "
        "params_learning_rate double, params_min_child_samples int, params_reg_alpha double, "
        "params_reg_lambda double, params_feature_fraction double, params_bagging_fraction double"
    ),
    "model_bundles": (
        "bundle_version string, model_kind string, trained_on date, threshold double, intercept double, "
        "terms array<struct<feature: string, center: double, spread: double, weight: double>>, "
        "nodes array<struct<tree_no: int, node_no: int, feature: string, cut: double, left_no: int, "
        "right_no: int, leaf_value: double, cover: bigint>>"
    ),
}

SCHEMAS = MARKETPLACE_SCHEMAS | RISK_SERVICE_SCHEMAS
