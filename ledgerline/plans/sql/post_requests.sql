-- The outcomes stored by the posting job: every distinct request decided in (dt, request_id) order per user, by a recursive fold.
{decided_requests}
SELECT * FROM outcomes
