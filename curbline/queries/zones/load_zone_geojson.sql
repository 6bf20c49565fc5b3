SELECT * FROM ${geojson_zones}
