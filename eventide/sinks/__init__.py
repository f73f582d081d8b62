"""Writers: hourly text folders, routed outputs, JDBC, topics, hash stores, upserts."""
