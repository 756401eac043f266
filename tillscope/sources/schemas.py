"""Explicit schemas for tables and exported documents, used on read to skip inference and enforce types."""

EXPORT_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "string",
    "country": "string",
}
EXPORT_SCHEMA = "line_no bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in EXPORT_FIELDS.items()
)

TABLE_SCHEMAS = {
    # Raw exports staged for loading.
    "invoice_lines": EXPORT_SCHEMA,
    "manual_invoice_lines": EXPORT_SCHEMA,
    "csv_lines": "line_no bigint, file_name string, line_text string",
    # Sales.
    "customers": "customer_id string, country string, first_seen timestamp_ntz, last_seen timestamp_ntz",
    "products": "product_id string, description string, category string, unit_price double",
    "transaction_headers": (
        "transaction_id string, customer_id string, invoice_date timestamp_ntz, country string"
    ),
    "transaction_items": "transaction_id string, product_id string, quantity int, unit_price double",
    # Run registry and result tables.
    "mining_runs": (
        "run_id string, run_type string, created_at timestamp_ntz, params_json string, notes string"
    ),
    "past_itemsets": "run_id string, itemset string, itemset_size int, support double",
    "past_rules": (
        "run_id string, antecedent string, consequent string, support double, confidence double, "
        "lift double, leverage double, conviction double"
    ),
    # Older runs stored only the centroid; their size and means are read as null.
    "past_centroids": (
        "run_id string, cluster_label bigint, centroid_json string, size bigint, avg_recency double, "
        "avg_frequency double, avg_monetary double"
    ),
    "past_assignments": (
        "run_id string, customer_id string, cluster_label bigint, distance_to_centroid double, "
        "rfm_r double, rfm_f double, rfm_m double"
    ),
    "past_outliers": (
        "run_id string, transaction_id string, anomaly_score double, is_outlier int, reason_json string"
    ),
}

# Record schemas for the dashboard's JSON documents, used for both writing and reading.
DOCUMENT_SCHEMAS = {
    "rules": (
        "antecedent array<string>, consequent array<string>, antecedent_str string, consequent_str string, "
        "rule_label string, support double, confidence double, lift double, leverage double, conviction double"
    ),
    "network_nodes": "product_id string, label string, category string, support double",
    "network_edges": (
        "source_id string, target_id string, n_rules bigint, support double, confidence double, lift double"
    ),
    "clusters": (
        "cluster_label bigint, size bigint, avg_recency double, avg_frequency double, avg_monetary double, "
        "centroid array<double>"
    ),
    "assigns": (
        "customer_id string, cluster_label bigint, distance_to_centroid double, recency double, frequency double, "
        "monetary double, pca_x double, pca_y double"
    ),
    "outliers": (
        "transaction_id string, place int, anomaly_score double, is_outlier int, customer_id string, "
        "invoice_minute string, n_items bigint, total_qty bigint, total_value double, reasons map<string, double>"
    ),
    "products": TABLE_SCHEMAS["products"],
    "daily": "invoice_day date, revenue double, n_transactions bigint, n_lines bigint",
    "categories": "category string, revenue double",
    "sample_tx": (
        "transaction_id string, product_id string, place int, invoice_day string, customer_id string, country string, "
        "product_label string, category string, quantity bigint, unit_price double, line_total double"
    ),
    "counts": (
        "n_transactions bigint, n_items bigint, n_customers bigint, n_products bigint, n_runs bigint, n_rules bigint, "
        "ready boolean, association_run string, clustering_run string, outlier_run string"
    ),
}
