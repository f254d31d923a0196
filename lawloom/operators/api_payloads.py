"""Parse landed statute API responses into rows for the law tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lawloom.functions.columns import alias_columns
from lawloom.functions.text import is_non_empty
from lawloom.operators.json_reader import with_parsed_json
from lawloom.operators.keyed import last_per_key
from lawloom.schemas import record

FETCH_ORDER = ("fetched_at", "response_id", "item_index")

# Map each table column to its API field names. A second name is the fallback when the first field is missing.
_LIST_FIELD_MAP = {
    "law_id": "법령ID",
    "law_serial_no": "법령일련번호",
    "current_history_code": "현행연혁코드",
    "law_name_korean": "법령명한글 법령명",
    "law_abbr_name": "법령약칭명",
    "promulgation_date": "공포일자",
    "promulgation_no": "공포번호",
    "revision_type": "제개정구분명",
    "ministry_name": "소관부처명 소관부처",
    "ministry_code": "소관부처코드",
    "law_type_name": "법령구분명 법령구분",
    "joint_ministry_type": "공동부령구분",
    "joint_promulgation_no": "공포번호",
    "enforcement_date": "시행일자",
    "self_other_law_yn": "자법타법여부",
    "law_detail_link": "법령상세링크",
}
_LIST_HEADER_FIELD_MAP = {
    "target": "target",
    "keyword": "keyword",
    "section": "section",
    "total_cnt": "totalCnt",
    "page": "page",
}
_CONTENT_FIELD_MAP = {
    "law_id": "법령ID",
    "promulgation_date": "공포일자",
    "promulgation_no": "공포번호",
    "language": "언어",
    "law_type": "법종구분",
    "law_type_code": "법종구분코드",
    "law_name_korean": "법령명_한글 법령명",
    "law_name_hanja": "법령명_한자",
    "law_abbr_name": "법령명약칭",
    "title_change_yn": "제명변경여부",
    "korean_law_yn": "한글법령여부",
    "chapter_section_no": "편장절관",
    "ministry_code": "소관부처코드",
    "ministry_name": "소관부처",
    "phone_number": "전화번호",
    "enforcement_date": "시행일자",
    "revision_type": "제개정구분",
    "appendix_edit_yn": "별표편집여부",
    "promulgated_law_yn": "공포법령여부",
    "department_name": "부서명",
    "department_phone": "부서연락처",
    "joint_ministry_type": "공동부령구분",
    "joint_type_code": "구분코드",
    "joint_promulgation_no": "공포번호",
    "article_no": "조문번호",
    "article_sub_no": "조문가지번호",
    "article_yn": "조문여부",
    "article_title": "조문제목",
    "article_enforcement_date": "조문시행일자",
    "article_revision_type": "조문제개정유형",
    "article_move_before": "조문이동이전",
    "article_move_after": "조문이동이후",
    "article_change_yn": "조문변경여부",
    "article_content": "조문내용 법령내용",
    "paragraph_no": "항번호",
    "paragraph_revision_type": "항제개정유형",
    "paragraph_revision_date_str": "항제개정일자문자열",
    "paragraph_content": "항내용",
    "item_no": "호번호",
    "item_content": "호내용",
    "article_reference": "조문참고자료",
    "addendum_promulgation_date": "부칙공포일자",
    "addendum_promulgation_no": "부칙공포번호",
    "addendum_content": "부칙내용",
    "appendix_no": "별표번호",
    "appendix_sub_no": "별표가지번호",
    "appendix_type": "별표구분",
    "appendix_title": "별표제목",
    "appendix_form_file_link": "별표서식파일링크",
    "appendix_hwp_filename": "별표HWP파일명",
    "appendix_pdf_file_link": "별표서식PDF파일링크",
    "appendix_pdf_filename": "별표PDF파일명",
    "appendix_image_filename": "별표이미지파일명",
    "appendix_content": "별표내용",
    "revision_content": "개정문내용",
    "revision_reason": "제개정이유내용",
}
_ARTICLE_HEADER_FIELD_MAP = {"law_key": "법령키 법령ID", "law_id": "법령ID"}
_ARTICLE_FIELD_MAP = {
    "promulgation_date": "공포일자",
    "promulgation_no": "공포번호",
    "language": "언어",
    "law_name_korean": "법령명_한글",
    "law_name_hanja": "법령명_한자",
    "law_type_code": "법종구분코드",
    "law_type_name": "법종구분명",
    "title_change_yn": "제명변경여부",
    "korean_law_yn": "한글법령여부",
    "chapter_section_no": "편장절관",
    "ministry_code": "소관부처코드",
    "ministry_name": "소관부처",
    "phone_number": "전화번호",
    "enforcement_date": "시행일자",
    "revision_type": "제개정구분",
    "proposal_type": "제안구분",
    "decision_type": "의결구분",
    "previous_law_name": "이전법령명",
    "article_enforcement_date": "조문별시행일자",
    "article_enforcement_date_str": "조문시행일자문자열",
    "appendix_enforcement_date_str": "별표시행일자문자열",
    "appendix_edit_yn": "별표편집여부",
    "promulgated_law_yn": "공포법령여부",
    "enforcement_date_edit_yn": "시행일기준편집여부",
    "article_no": "조문번호",
    "article_yn": "조문여부",
    "article_title": "조문제목",
    "article_enforcement_date_detail": "조문시행일자",
    "article_move_before": "조문이동이전",
    "article_move_after": "조문이동이후",
    "article_change_yn": "조문변경여부",
    "article_content": "조문내용",
    "paragraph_no": "항번호",
    "paragraph_content": "항내용",
    "item_no": "호번호",
    "item_content": "호내용",
    "subitem_no": "목번호",
    "subitem_content": "목내용",
}


@dataclass(frozen=True)
class Endpoint:
    """The response schema of an API endpoint: ``{root: {header fields..., holder: item or [items]}}``."""

    name: str
    root: str
    holder: str
    holds_array: bool
    header: Mapping[str, str]
    item: Mapping[str, str]

    def only(self, columns: Sequence[str]) -> "Endpoint":
        """Return a copy of this endpoint with its schema pruned to the fields needed for ``columns``."""
        header, item = (
            {c: names for c, names in field_map.items() if c in columns}
            for field_map in (self.header, self.item)
        )
        return replace(self, header=header, item=item)

    @property
    def schema(self) -> StructType:
        item = record(" ".join(self.item.values()))
        root = record(
            " ".join(self.header.values()),
            **{self.holder: ArrayType(item) if self.holds_array else item},
        )
        return record(**{self.root: root})

    def parse(self, responses: DataFrame) -> DataFrame:
        """Parse this endpoint's responses into ``parsed``. Invalid ones get a ``problem`` and keep the raw ``body``."""
        parsed = with_parsed_json(
            responses.filter(F.col("endpoint") == self.name),
            "json",
            "body",
            self.schema,
        )
        root = F.col("json")[self.root]
        parse_error = (
            F.when(F.col("body").isNull(), "no_body")
            .when(F.col("json").isNull(), "not_json_object")
            .when(root[self.holder].isNull(), "unexpected_shape")
        )
        return parsed.select(
            "response_id",
            "endpoint",
            "fetched_at",
            *alias_columns(
                parsed=root,
                problem=parse_error,
                body=F.when(parse_error.isNotNull(), F.col("body")),
            ),
        )

    def rows(self, parsed: DataFrame) -> DataFrame:
        """Explode valid parsed responses into one row per item, using the table column names."""
        payload = F.col("parsed")[self.holder]
        items = parsed.filter(F.col("problem").isNull()).select(
            "response_id",
            "fetched_at",
            *_map_fields_to_columns(F.col("parsed"), self.header),
            F.posexplode(payload if self.holds_array else F.array(payload)).alias(
                "item_index", "item"
            ),
        )
        return items.select(
            *FETCH_ORDER,
            *self.header,
            *_map_fields_to_columns(F.col("item"), self.item),
        )


LIST_ENDPOINT = Endpoint(
    "law_list", "LawSearch", "law", True, _LIST_HEADER_FIELD_MAP, _LIST_FIELD_MAP
)
CONTENT_ENDPOINT = Endpoint(
    "law_content", "LawContent", "law", False, {}, _CONTENT_FIELD_MAP
)
ARTICLE_ENDPOINT = Endpoint(
    "law_articles",
    "LawArticles",
    "articles",
    True,
    _ARTICLE_HEADER_FIELD_MAP,
    _ARTICLE_FIELD_MAP,
)


def _map_fields_to_columns(
    source: Column, field_map: Mapping[str, str]
) -> list[Column]:
    return [
        F.coalesce(*(source[name] for name in names.split())).alias(column)
        for column, names in field_map.items()
    ]


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the responses with a missing or invalid body, for a quarantine table."""
    return parsed.filter(F.col("problem").isNotNull()).drop("parsed")


def get_latest_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the most recently fetched row for each key, ignoring rows with a null or empty ``law_id``."""
    return last_per_key(df.filter(is_non_empty("law_id")), key_cols, FETCH_ORDER).drop(
        *FETCH_ORDER
    )


def get_latest_listings(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``law_id`` and ``columns`` from the latest listing of each law."""
    endpoint = LIST_ENDPOINT.only(["law_id", *columns])
    return get_latest_rows(endpoint.rows(endpoint.parse(responses)), ["law_id"])


def get_failed_calls(responses: DataFrame) -> DataFrame:
    """Return the distinct failed API calls, without their response bodies."""
    return responses.filter(F.col("error_class").isNotNull()).drop("body").distinct()
