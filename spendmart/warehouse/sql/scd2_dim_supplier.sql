FROM supplier_versions
