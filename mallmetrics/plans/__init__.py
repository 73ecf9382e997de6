"""KPI jobs: each public function takes (spark, tables folder, ...) and returns a DataFrame."""
