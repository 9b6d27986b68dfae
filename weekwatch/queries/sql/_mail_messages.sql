-- The mail log with each message's user, time and features.
WITH matched AS (
    SELECT *, lower(trim(date_text, ' ')) AS written,
        regexp_extract(written, '^(\d{4})-(\d\d)-(\d\d)(?:[ t](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:z|[+-]\d\d:\d\d)?)?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS iso,
        regexp_extract(written, '^(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d):(\d\d)$',
            ['mo', 'd', 'y', 'h', 'mi', 's']) AS us,
        regexp_extract(written, '(?s)^(?:(?:mon|tue|wed|thu|fri|sat|sun), )?(\d\d?) ([a-z]{3}) (\d{4}) (\d\d):(\d\d):(\d\d)(?: .*)?$',
            ['d', 'mo', 'y', 'h', 'mi', 's']) AS mail
    FROM mail_log
), parts AS (
    SELECT *,
        TRY_CAST(iso.y || us.y || mail.y AS INT) AS y,
        coalesce(TRY_CAST(iso.mo || us.mo AS INT), list_position(
            ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], mail.mo)) AS mo,
        TRY_CAST(iso.d || us.d || mail.d AS INT) AS d,
        CAST('0' || iso.h || us.h || mail.h AS INT) AS h,
        CAST('0' || iso.mi || us.mi || mail.mi AS INT) AS mi,
        CAST('0' || iso.s || us.s || mail.s AS INT) AS s,
        CAST(rpad(iso.f, 6, '0') AS INT) AS micros
    FROM matched
)
SELECT event_id, date_text, sender, recipients, subject, body, received_at,
    nullif(regexp_extract(sender, '^[^@>\pZ\t-\r\x{85}]+'), '') AS user_name,
    CASE WHEN y > 0 AND h < 24 AND mi < 60 AND s < 60
        THEN TRY(make_timestamp(y, mo, d, h, mi, s)) + to_microseconds(micros) END AS event_time,
    CAST(date_trunc('week', event_time) AS DATE) AS week_start,
    coalesce(length(body), 0) AS body_len,
    CAST(coalesce(regexp_matches(lower(body),
        '(^|[^\pL\pN_])(resign|quit|leaving|angry|frustrat|complain)($|[^\pL\pN_])'), false) AS INT) AS kw_hit
FROM parts
