SELECT
    * EXCLUDE (status_value, method_values, code_values),
    coalesce(['INTERNAL', 'SERVER', 'CLIENT', 'PRODUCER', 'CONSUMER'][greatest(kind, 0)], 'UNSPECIFIED') AS span_kind,
    coalesce(status_value.int_value::VARCHAR, status_value.string_value, '') AS http_status,
    regexp_full_match(http_status, '[0-9]+') AND try_cast(http_status AS DOUBLE) >= 500 AS is_error,
    coalesce(method_values[1], method_values[2], 'GET') AS http_method,
    coalesce(code_values[1], code_values[2], '') AS http_status_code,
    end_ns::HUGEINT - start_ns AS duration,
    len([b FOR b IN [1, 10, 20, 60, 100, 1000, 2500] IF end_ns::HUGEINT - start_ns > b * 100000])::INT AS bucket_index
FROM (
    SELECT
        * REPLACE (
            coalesce(service_name, 'UNKNOWN') AS service_name,
            make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
            nullif(trace_id, '') AS trace_id,
            nullif(span_id, '') AS span_id,
            nullif(parent_span_id, '') AS parent_span_id
        ),
        spans.service_name AS sent_service_name,
        [a.value FOR a IN attributes IF a.key = 'http.response.status_code'][1] AS status_value,
        [coalesce(v.int_value::VARCHAR, v.string_value, v.bool_value::VARCHAR) FOR v IN [
            [a.value FOR a IN attributes IF a.key = 'http.method'][1],
            [a.value FOR a IN resource_attributes IF a.key = 'http.method'][1]
        ]] AS method_values,
        [coalesce(v.int_value::VARCHAR, v.string_value, v.bool_value::VARCHAR) FOR v IN [
            [a.value FOR a IN attributes IF a.key = 'http.status_code'][1],
            [a.value FOR a IN resource_attributes IF a.key = 'http.status_code'][1]
        ]] AS code_values
    FROM spans
)
