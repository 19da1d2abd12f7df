"""Native Spark column builders: text helpers, patterns and field extractors."""
